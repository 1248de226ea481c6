"""Rank comparison across sites that differ from each other.

Van Elteren's test ranks values only within their own site and combines the
sites' U statistics, so a site whose values all lie higher or lower has no
influence on the result.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType


@F.pandas_udf(DoubleType())
def normal_p_value(z: pd.Series) -> pd.Series:
    """Two-sided p-value of a standard normal statistic."""
    return z.map(lambda v: None if pd.isna(v) else math.erfc(abs(v) / math.sqrt(2))).astype("float64")


def stratified_statistics(u_table: DataFrame, tests: Sequence[str]) -> DataFrame:
    """``tests, strata, n1, n2, z, p_value`` from one ``n1, n2, u, tie_term`` row per test and stratum.

    Strata with an empty arm are left out. ``z`` is positive where responders
    have the higher values, and 0 with a p-value of 1 where all values of each
    stratum are equal.
    """
    n1, n2 = F.col("n1").cast("double"), F.col("n2").cast("double")
    n = n1 + n2
    excess = (F.col("u") - n1 * n2 / 2) / (n + 1)
    variance = n1 * n2 / 12 * ((n + 1) - F.col("tie_term") / (n * (n - 1))) / ((n + 1) * (n + 1))
    sums = (
        u_table.filter((F.col("n1") > 0) & (F.col("n2") > 0))
        .groupBy(*tests)
        .agg(
            F.count(F.lit(1)).alias("strata"),
            F.sum("n1").alias("n1"),
            F.sum("n2").alias("n2"),
            F.sum(excess).alias("_excess"),
            # A stratum of equal values has no variance, whatever rounding leaves of it.
            F.sum(F.when(F.col("tie_term") < n * (n * n - 1), variance).otherwise(0.0)).alias("_variance"),
        )
    )
    z = F.when(F.col("_variance") > 0, F.col("_excess") / F.sqrt("_variance")).otherwise(0.0)
    return sums.select(*tests, "strata", "n1", "n2", z.alias("z")).withColumn("p_value", normal_p_value("z"))
