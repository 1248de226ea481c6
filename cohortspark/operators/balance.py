"""How alike the two response arms are in their subjects' characteristics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortspark.config import NON_RESPONDER, RESPONDER

MEAN_LEVEL = "mean"


def standardized_differences(subjects: DataFrame, number: str, categories: Sequence[str], arm: str = "response_group") -> DataFrame:
    """``characteristic, level`` with both arms' sizes and values, and their standardised difference.

    ``subjects`` has one row per subject. The column ``number`` is compared by its
    mean (one row, always present), each of ``categories`` by the share of every
    level. NULLs are left out. All sums come from one grouping of the subjects.
    """
    rows = [F.struct(F.lit(number).alias("characteristic"), F.lit(MEAN_LEVEL).alias("level"), F.col(number).cast("long").alias("value"))]
    rows += [F.struct(F.lit(c).alias("characteristic"), F.col(c).alias("level"), F.lit(1).cast("long").alias("value")) for c in categories]
    long = subjects.select(F.col(arm).alias("arm"), F.inline(F.array(*rows))).filter("level IS NOT NULL AND value IS NOT NULL")
    always = subjects.sparkSession.range(1).select(F.lit(None).cast("string").alias("arm"), F.lit(number), F.lit(MEAN_LEVEL), F.lit(None).cast("long"))

    def in_arm(name: str, value: Column) -> Column:
        return F.when(F.col("arm") == name, value)

    value = F.col("value")
    sums = []
    for i, name in enumerate((RESPONDER, NON_RESPONDER), 1):
        sums += [F.count(in_arm(name, value)).alias(f"n{i}"), F.sum(in_arm(name, value)).alias(f"sum{i}")]
        sums += [F.sum(in_arm(name, value.cast("decimal(38,0)") * value)).alias(f"squares{i}")]
    grouped = long.union(always).groupBy("characteristic", "level").agg(*sums)

    is_mean = F.col("level").eqNullSafe(MEAN_LEVEL) & (F.col("characteristic") == number)
    all_levels = Window.partitionBy("characteristic")
    for i in (1, 2):
        n = F.sum(f"n{i}").over(all_levels)
        total = F.coalesce(F.col(f"sum{i}"), F.lit(0)).cast("double")
        grouped = grouped.withColumn(f"size{i}", n).withColumn(f"value{i}", F.try_divide(total, F.col(f"size{i}")))
        # n squares minus the squared sum is exact in whole numbers.
        spread = (F.col(f"squares{i}") * F.col(f"size{i}") - F.col(f"sum{i}").cast("decimal(38,0)") * F.col(f"sum{i}")).cast("double")
        variance = F.try_divide(F.try_divide(spread, F.col(f"size{i}")), F.col(f"size{i}") - 1)
        share = F.col(f"value{i}")
        grouped = grouped.withColumn(f"variance{i}", F.when(is_mean, variance).otherwise(share * (1 - share)))
    pooled = F.sqrt((F.col("variance1") + F.col("variance2")) / 2)
    return grouped.select(
        "characteristic",
        "level",
        F.col("size1").alias("responder_n"),
        F.col("size2").alias("non_responder_n"),
        F.col("value1").alias("responder_value"),
        F.col("value2").alias("non_responder_value"),
        F.try_divide(F.col("value1") - F.col("value2"), pooled).alias("standardized_difference"),
    )
