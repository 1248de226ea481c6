"""Looks at a growing study: the cohort as it was known at the end of each month.

A sheet line stands for its sample from the month it arrived in until a later
line replaces it. So each value enters an arm in one month and may leave it in
another, and the values of every look follow from running counts of these changes.
Samples are read once, however many looks there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortspark.config import DECLARED_POPULATIONS
from cohortspark.functions import percentage_of, round_half_even
from cohortspark.operators import cohorts
from cohortspark.operators.composition import PERCENT_DECIMALS
from cohortspark.operators.sheet import ARRIVAL_ORDER, parse_lines

MICROS_PER_DAY = 86_400_000_000
LOOK_FIELDS = (*ARRIVAL_ORDER, "subject", "condition", "sample", "treatment", "response", "sample_type", *DECLARED_POPULATIONS)


def month_of(time: Column) -> Column:
    """First day of the UTC month of a timestamp, in any session time zone."""
    return F.trunc(F.date_from_unix_date(F.floor(F.unix_micros(time) / MICROS_PER_DAY).cast("int")), "month")


def look_lines(sheet: DataFrame) -> DataFrame:
    """The valid lines with the fields that a look needs; lines are judged before copies are dropped, so only these fields move."""
    return parse_lines(sheet).filter("valid").select(*LOOK_FIELDS).distinct()


def monthly_looks(valid: DataFrame) -> DataFrame:
    """``month``: every month from the first to the last upload, without gaps."""
    span = valid.agg(F.min(month_of(F.col("uploaded_at"))).alias("first"), F.max(month_of(F.col("uploaded_at"))).alias("last"))
    return span.select(F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))).alias("month"))


def standing_lines(valid: DataFrame) -> DataFrame:
    """Lines that are their sample's newest at the end of some month, with ``entered`` and ``left``, its
    months as the newest: from ``entered`` up to, not including, ``left`` (NULL while it still is)."""
    history = Window.partitionBy("sample").orderBy(*ARRIVAL_ORDER)
    months = valid.withColumn("entered", month_of(F.col("uploaded_at"))).withColumn("left", F.lead("entered").over(history))
    return months.filter(F.col("left").isNull() | (F.col("left") > F.col("entered")))


def look_histograms(valid: DataFrame, looks: DataFrame) -> DataFrame:
    """``month, population, response_group, percentage, _c``: the analysis cohort's values at each look.

    A sample's indication is the condition on its subject's first valid line, which
    no later upload changes.
    """
    subjects = valid.groupBy("subject").agg(F.min_by("condition", F.struct(*ARRIVAL_ORDER)).alias("indication"))
    lines = standing_lines(valid).filter(cohorts.response_condition()).join(subjects, "subject").filter(cohorts.cohort_condition())
    total = sum(F.col(p) for p in DECLARED_POPULATIONS)
    counts = cohorts.label_response_groups(lines).withColumn("total_count", total).unpivot(
        ["response_group", "entered", "left", "total_count"], list(DECLARED_POPULATIONS), "population", "count"
    )
    share = round_half_even(percentage_of(F.col("count"), F.col("total_count")), PERCENT_DECIMALS)
    moves = F.array(F.struct(F.col("entered").alias("month"), F.lit(1).alias("by")), F.struct(F.col("left").alias("month"), F.lit(-1).alias("by")))
    value = ["population", "response_group", "percentage"]
    changes = (
        counts.withColumn("percentage", share)
        .select(*value, F.inline(moves))
        .filter("month IS NOT NULL AND percentage IS NOT NULL")
        .groupBy(*value, "month")
        .agg(F.sum("by").alias("by"))
    )
    # One row per look in which a value's count changes; the count then holds until the next such look.
    running = Window.partitionBy(*value).orderBy("month")
    last = F.lit(looks.agg(F.max("month")).first()[0]).cast("date")
    held = (
        changes.withColumn("_c", F.sum("by").over(running))
        .withColumn("until", F.add_months(F.lead("month").over(running), -1))
        .filter("_c > 0")
    )
    month = F.explode(F.sequence("month", F.coalesce("until", last), F.expr("INTERVAL 1 MONTH")))
    return held.select(month.alias("month"), *value, "_c")
