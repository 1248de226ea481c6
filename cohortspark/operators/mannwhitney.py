"""Two-arm comparison: Mann-Whitney U, its two-sided p-value and FDR control.

U is computed from a value histogram instead of from pairs: with ``a`` and
``b`` the responder and non-responder counts of a distinct value and ``B`` the
number of non-responder values below it,

    U1 = sum(a * (B + b / 2)),   T = sum(t**3 - t) with t = a + b.

``B`` is a running sum over values in order. For 4-decimal percentages a test
has at most 1,000,001 distinct values, and the sum is one window per test; for
unbounded values it is taken in two levels (bucket totals, then a running sum
inside each bucket) so that a test with many distinct values is still spread
over many tasks. Only the one-row-per-test summary reaches Python, for the
p-value.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortspark.config import ALPHA, DECLARED_POPULATIONS, NON_RESPONDER, RESPONDER
from cohortspark.functions import clip_upper
from cohortspark.operators.keys import join_on_keys
from cohortspark.operators.quantiles import BUCKETS_PER_UNIT, bucket_offsets, exact_median, group_histogram

# Arms at most this small, without ties, get the exact null distribution of U.
EXACT_MAX_ARM = 8

ARM_COLUMN = "response_group"
VALUE_COLUMN = "percentage"


def cohort_histogram(rows: DataFrame, tests: Sequence[str]) -> DataFrame:
    """``tests, response_group, percentage, _c``: rows per test, arm and value, checkpointed.

    Every later step (groups, arm sizes, medians, U, box statistics) reads
    this small table instead of the cohort rows.
    """
    return group_histogram(rows.select(*tests, ARM_COLUMN, VALUE_COLUMN), [*tests, ARM_COLUMN], VALUE_COLUMN)


def arm_counts(histogram: DataFrame, tests: Sequence[str], bucket_scale: float = BUCKETS_PER_UNIT) -> DataFrame:
    """``tests, _v, a, b, _b``: responder and non-responder counts of each distinct value."""
    arm = F.col(ARM_COLUMN)
    return (
        histogram.filter(F.col(VALUE_COLUMN).isNotNull() & arm.isin(RESPONDER, NON_RESPONDER))
        .groupBy(*tests, F.col(VALUE_COLUMN).cast("double").alias("_v"))
        .agg(
            F.sum(F.when(arm == F.lit(RESPONDER), F.col("_c")).otherwise(F.lit(0))).alias("a"),
            F.sum(F.when(arm == F.lit(NON_RESPONDER), F.col("_c")).otherwise(F.lit(0))).alias("b"),
        )
        .withColumn("_b", F.floor(F.col("_v") * F.lit(bucket_scale)))
    )


def u_from_histogram(
    histogram: DataFrame, tests: Sequence[str], bucket_scale: float | None = BUCKETS_PER_UNIT
) -> DataFrame:
    """``tests, n1, n2, u, tie_term`` from a ``cohort_histogram``.

    ``bucket_scale=None`` takes the running sum in one window per test, for
    tests with a bounded number of distinct values.
    """
    tests = list(tests)
    counts = arm_counts(histogram, tests, bucket_scale or 1.0)
    if bucket_scale is None:
        earlier = Window.partitionBy(*tests).orderBy("_v").rowsBetween(Window.unboundedPreceding, -1)
        rows = counts.withColumn("_below", F.coalesce(F.sum("b").over(earlier), F.lit(0)))
    else:
        offsets = bucket_offsets(counts, tests, ["b"]).select(*tests, "_b", "b_before")
        rows = join_on_keys(counts, offsets, [*tests, "_b"])
        within = Window.partitionBy(*tests, "_b").orderBy("_v").rowsBetween(Window.unboundedPreceding, -1)
        below = F.col("b_before") + F.coalesce(F.sum("b").over(within), F.lit(0))
        rows = rows.withColumn("_below", below)
    t = (F.col("a") + F.col("b")).cast("double")
    summary = rows.groupBy(*tests).agg(
        F.sum("a").cast("bigint").alias("n1"),
        F.sum("b").cast("bigint").alias("n2"),
        F.sum(F.col("a").cast("double") * (F.col("_below").cast("double") + F.col("b").cast("double") / 2.0)).alias("_u"),
        F.sum(t * t * t - t).alias("_tie"),
    )
    both = (F.col("n1") > 0) & (F.col("n2") > 0)
    return summary.select(
        *tests, "n1", "n2", F.when(both, F.col("_u")).alias("u"), F.when(both, F.col("_tie")).alias("tie_term")
    )


def mann_whitney_u(values: DataFrame, tests: Sequence[str], bucket_scale: float = BUCKETS_PER_UNIT) -> DataFrame:
    """``tests, n1, n2, u, tie_term`` for every test with at least one value.

    ``values`` holds ``tests, response_group, percentage`` rows. ``u`` is the
    responder arm's U (pairs with the responder value larger, plus half the
    ties); ``u`` and ``tie_term`` are NULL when an arm is empty.
    """
    return u_from_histogram(cohort_histogram(values, tests), tests, bucket_scale)


def _gaussian_binomial_counts(m: int, n: int) -> np.ndarray:
    """Number of arm splits giving each U = 0..m*n, for arm sizes m and n.

    These are the coefficients of prod_{i=1..m} (1 - q**(n+i)) / (1 - q**i),
    built one factor pair at a time. The arithmetic is exact: 64-bit integers
    while the total number of splits fits, Python integers beyond that.
    Cancellation in floating point would make the far tail meaningless.
    """
    m, n = min(m, n), max(m, n)
    total = math.comb(m + n, m)
    dtype = np.int64 if 2 * total < 2**62 else object
    counts = np.zeros(m * n + m + 1, dtype=dtype)
    counts[0] = 1
    for i in range(1, m + 1):
        shift = n + i
        counts[shift:] = counts[shift:] - counts[:-shift].copy()
        for residue in range(i):
            counts[residue::i] = np.cumsum(counts[residue::i])
    return counts[: m * n + 1]


def exact_two_sided_p(n1: int, n2: int, u: float) -> float:
    """``min(1, 2 * P(U >= max(u, n1*n2 - u)))`` under the null distribution of U."""
    counts = _gaussian_binomial_counts(n1, n2)
    big = max(u, n1 * n2 - u)
    start = int(math.ceil(big))
    tail = int(counts[start:].sum()) if start < len(counts) else 0
    total = math.comb(n1 + n2, n1)
    return min(1.0, 2 * tail / total)


def normal_two_sided_p(n1: int, n2: int, u: float, tie_term: float) -> float:
    """Normal approximation with tie and continuity corrections; 1 when the variance is 0."""
    n = n1 + n2
    variance = n1 * n2 / 12.0 * ((n + 1) - tie_term / (n * (n - 1)))
    if not variance > 0:
        return 1.0
    z = (abs(u - n1 * n2 / 2.0) - 0.5) / math.sqrt(variance)
    return min(1.0, math.erfc(z / math.sqrt(2.0)))


def two_sided_p(n1, n2, u, tie_term) -> tuple[float | None, str | None]:
    if n1 is None or n2 is None or u is None or n1 < 1 or n2 < 1 or pd.isna(u):
        return None, None
    n1, n2 = int(n1), int(n2)
    if min(n1, n2) <= EXACT_MAX_ARM and tie_term == 0:
        return exact_two_sided_p(n1, n2, float(u)), "exact"
    return normal_two_sided_p(n1, n2, float(u), float(tie_term)), "normal"


P_VALUE_TYPE = T.StructType([T.StructField("p_value", T.DoubleType()), T.StructField("method", T.StringType())])


@F.pandas_udf(P_VALUE_TYPE)
def mann_whitney_p_value(n1: pd.Series, n2: pd.Series, u: pd.Series, tie_term: pd.Series) -> pd.DataFrame:
    """Two-sided p-value and method for one-row-per-test summaries."""
    results = [
        two_sided_p(
            None if pd.isna(a) else a, None if pd.isna(b) else b, None if pd.isna(c) else c, None if pd.isna(d) else d
        )
        for a, b, c, d in zip(n1, n2, u, tie_term, strict=True)
    ]
    return pd.DataFrame({"p_value": [r[0] for r in results], "method": [r[1] for r in results]})


def with_p_values(u_table: DataFrame) -> DataFrame:
    """Add ``p_value`` and ``method`` to a ``n1, n2, u, tie_term`` table."""
    p = mann_whitney_p_value("n1", "n2", "u", "tie_term")
    return u_table.withColumn("_p", p).select(
        *[c for c in u_table.columns], F.col("_p.p_value").alias("p_value"), F.col("_p.method").alias("method")
    )


def benjamini_hochberg(rows: DataFrame, family: Sequence[str], p: str = "p_value", name: str = "fdr_adjusted_p_value") -> DataFrame:
    """Add the Benjamini-Hochberg adjusted p-value within each family.

    ``m`` is the number of rows in the family, NULL p-values included. Rows are
    ranked by p ascending with NULL last; ``q(i) = min(1, min_{j >= i} p(j) * m / j)``.
    A NULL p stays NULL.
    """
    family = list(family)
    group = Window.partitionBy(*family) if family else Window.partitionBy(F.lit(0))
    ranked = rows.withColumn("_rank", F.row_number().over(group.orderBy(F.col(p).asc_nulls_last())))
    ranked = ranked.withColumn("_m", F.count(F.lit(1)).over(group))
    ranked = ranked.withColumn("_scaled", F.col(p) * F.col("_m") / F.col("_rank"))
    later = group.orderBy(F.col("_rank").desc()).rowsBetween(Window.unboundedPreceding, 0)
    adjusted = F.when(F.col(p).isNotNull(), clip_upper(F.min("_scaled").over(later), 1.0))
    return ranked.withColumn(name, adjusted).drop("_rank", "_m", "_scaled")


def significance_flags(rows: DataFrame, alpha: float = ALPHA) -> DataFrame:
    return rows.withColumn(
        "nominally_significant_p_0_05", F.coalesce(F.col("p_value") < F.lit(alpha), F.lit(False))
    ).withColumn("significant_at_fdr_0_05", F.coalesce(F.col("fdr_adjusted_p_value") < F.lit(alpha), F.lit(False)))


def arm_medians(histogram: DataFrame, tests: Sequence[str], bucket_scale: float | None = BUCKETS_PER_UNIT) -> DataFrame:
    """``tests, responder_n, non_responder_n, responder_median_pct, non_responder_median_pct``
    from a ``cohort_histogram``."""
    tests = list(tests)
    arms = histogram.filter(F.col(ARM_COLUMN).isin(RESPONDER, NON_RESPONDER))
    medians = exact_median(arms, [*tests, ARM_COLUMN], VALUE_COLUMN, weight="_c", bucket_scale=bucket_scale)
    arm = F.col(ARM_COLUMN)
    return medians.groupBy(*tests).agg(
        F.max(F.when(arm == RESPONDER, F.col("n"))).alias("responder_n"),
        F.max(F.when(arm == NON_RESPONDER, F.col("n"))).alias("non_responder_n"),
        F.max(F.when(arm == RESPONDER, F.col("median"))).alias("responder_median_pct"),
        F.max(F.when(arm == NON_RESPONDER, F.col("median"))).alias("non_responder_median_pct"),
    )


def report_frame(groups: DataFrame, populations: Sequence[str] = DECLARED_POPULATIONS) -> DataFrame:
    """Every group with every declared population: the rows a comparison reports."""
    return groups.select(*groups.columns, F.explode(F.array(*[F.lit(p) for p in populations])).alias("population"))


COMPARISON_COLUMNS: tuple[str, ...] = (
    "population",
    "responder_n",
    "non_responder_n",
    "responder_median_pct",
    "non_responder_median_pct",
    "median_difference_pct",
    "mann_whitney_u",
    "p_value",
    "fdr_adjusted_p_value",
    "nominally_significant_p_0_05",
    "significant_at_fdr_0_05",
)


def compare_arms(
    rows: DataFrame,
    group_keys: Sequence[str] = (),
    populations: Sequence[str] = DECLARED_POPULATIONS,
    alpha: float = ALPHA,
    extra: Sequence[str] = (),
    bucket_scale: float | None = None,
) -> DataFrame:
    """Responder against non-responder, per group and declared population.

    ``rows`` holds ``group_keys, population, response_group, percentage`` of
    the cohort. Every group present in ``rows`` is reported with every
    declared population. Arm values are the non-NULL percentages of the
    declared populations in the two arms; an empty arm gives size 0 and NULL
    median, U and p. The FDR family is the group. ``extra`` names additional
    columns to keep (``n1, n2, tie_term, method``).

    The default ``bucket_scale=None`` ranks each test's value histogram in one
    window: arm values are 4-decimal percentages, so a test has at most
    1,000,001 distinct values however many rows it has. Pass a scale for
    values without such a bound.
    """
    group_keys = list(group_keys)
    histogram = cohort_histogram(rows, [*group_keys, "population"])
    groups = histogram.select(*group_keys).distinct() if group_keys else rows.sparkSession.range(1).select()
    return compare_histograms(histogram, groups, populations, alpha, extra, bucket_scale)


def compare_histograms(
    histogram: DataFrame,
    groups: DataFrame,
    populations: Sequence[str] = DECLARED_POPULATIONS,
    alpha: float = ALPHA,
    extra: Sequence[str] = (),
    bucket_scale: float | None = None,
) -> DataFrame:
    """``compare_arms`` from a ``cohort_histogram``, for every row of ``groups``, present in it or not."""
    group_keys = groups.columns
    tests = [*group_keys, "population"]
    frame = report_frame(groups, populations)
    declared = histogram.filter(F.col("population").isin(list(populations)))
    medians = arm_medians(declared, tests, bucket_scale)
    u = with_p_values(u_from_histogram(declared, tests, bucket_scale))
    out = join_on_keys(join_on_keys(frame, medians, tests, "left"), u, tests, "left")
    out = out.select(
        *tests,
        F.coalesce(F.col("responder_n"), F.lit(0)).cast("bigint").alias("responder_n"),
        F.coalesce(F.col("non_responder_n"), F.lit(0)).cast("bigint").alias("non_responder_n"),
        "responder_median_pct",
        "non_responder_median_pct",
        (F.col("responder_median_pct") - F.col("non_responder_median_pct")).alias("median_difference_pct"),
        F.col("u").alias("mann_whitney_u"),
        "p_value",
        *[F.col(c) for c in extra],
    )
    out = significance_flags(benjamini_hochberg(out, group_keys), alpha)
    return out.select(*group_keys, *COMPARISON_COLUMNS, *extra)


def direction_of(difference: Column) -> Column:
    return F.when(difference > 0, F.lit("higher in responders")).otherwise(F.lit("higher in non-responders"))
