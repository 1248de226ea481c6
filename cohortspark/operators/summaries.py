"""Cohort summaries: distinct counts, means, facet values, pivots and box statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.config import DECLARED_POPULATIONS, MALE_RESPONDER_SUBSET_LABEL, NON_RESPONDER, RESPONDER
from cohortspark.functions import exact_mean, round_half_even
from cohortspark.operators.cohorts import FACETS
from cohortspark.operators.keys import join_on_keys
from cohortspark.operators.quantiles import BUCKETS_PER_UNIT, LINEAR, exact_median, exact_quantiles, group_histogram


def distinct_count_by(rows: DataFrame, key: str, entity: str, name: str) -> DataFrame:
    """``key, name``: distinct non-NULL ``entity`` values per non-NULL ``key`` value.

    Keys compare exactly: blank is a group of its own and case is kept. Spark
    removes repeated pairs before it counts, so a hot key only costs its number
    of distinct entities, and the rows are computed once.
    """
    return rows.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count_distinct(entity).cast("bigint").alias(name))


def male_responder_mean(baseline: DataFrame, label: str = MALE_RESPONDER_SUBSET_LABEL) -> DataFrame:
    """One row: mean ``count`` of rows with gender ``M`` and response ``yes`` (any case), 2 decimals."""
    keep = (F.upper("gender") == F.lit("M")) & (F.lower("response") == F.lit("yes"))
    return baseline.agg(round_half_even(exact_mean(F.when(keep, F.col("count"))), 2).alias("average_count")).select(
        F.lit(label).alias("subset"),
        F.lit("b_cell").alias("population"),
        F.col("average_count").cast("double").alias("average_count"),
    )


def subset_size(rows: DataFrame, sample: str = "sample", subject: str = "subject_id") -> DataFrame:
    """``metric, count``: distinct samples and distinct non-NULL subjects, in long form."""
    sizes = rows.agg(
        F.count_distinct(F.col(sample)).alias("samples"), F.count_distinct(F.col(subject)).alias("subjects")
    )
    return sizes.select(
        F.explode(
            F.array(
                F.struct(F.lit("samples").alias("metric"), F.col("samples").alias("count")),
                F.struct(F.lit("subjects").alias("metric"), F.col("subjects").alias("count")),
            )
        ).alias("m")
    ).select(F.col("m.metric").alias("metric"), F.col("m.count").cast("bigint").alias("count"))


def cohort_metrics(rows: DataFrame) -> DataFrame:
    """One row: distinct samples, distinct non-NULL subjects and rows; zeros when empty."""
    return rows.agg(
        F.count_distinct("sample").cast("bigint").alias("samples"),
        F.count_distinct("subject_id").cast("bigint").alias("subjects"),
        F.count(F.lit(1)).cast("bigint").alias("rows"),
    )


def arm_sample_counts(cohort: DataFrame) -> DataFrame:
    """Distinct samples per population and response group that occur together."""
    return (
        cohort.filter(F.col("population").isNotNull() & F.col("response_group").isNotNull())
        .select("population", "response_group", "sample")
        .distinct()
        .groupBy("population", "response_group")
        .agg(F.count(F.lit(1)).cast("bigint").alias("samples"))
    )


def baseline_mean_counts(baseline_rows: DataFrame) -> DataFrame:
    """Mean raw count per population, upper-cased gender and lower-cased response."""
    grouped = baseline_rows.select(
        "population",
        F.upper("gender").alias("gender_group"),
        F.lower("response").alias("response_group"),
        "count",
    ).filter(F.col("gender_group").isNotNull() & F.col("response_group").isNotNull())
    return grouped.groupBy("population", "gender_group", "response_group").agg(
        F.count(F.lit(1)).cast("bigint").alias("samples"),
        round_half_even(exact_mean(F.col("count")), 2).alias("average_count"),
    )


def facet_values(rows: DataFrame, facets: Sequence[str] = FACETS) -> DataFrame:
    """``facet, value, rows``: every non-NULL value of each facet with its row count."""
    long = rows.select(
        F.explode(F.array(*[F.struct(F.lit(f).alias("facet"), F.col(f).alias("value")) for f in facets])).alias("fv")
    ).select("fv.facet", "fv.value")
    return (
        long.filter(F.col("value").isNotNull())
        .groupBy("facet", "value")
        .agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    )


def keys_present(keys: Sequence[str]):
    condition = F.lit(True)
    for key in keys:
        condition = condition & F.col(key).isNotNull()
    return condition


def _weighted_mean(value, weight, decimals: int | None):
    """Mean of a histogram's values; with ``decimals``, summed exactly in 10**-decimals units."""
    if decimals is None:
        return F.try_divide(F.sum(value * weight), F.sum(weight).cast("double"))
    scale = float(10**decimals)
    units = F.rint(value * F.lit(scale)).cast("bigint")
    return F.try_divide(F.sum(units * weight).cast("double"), F.sum(weight) * F.lit(scale))


def frequency_summary(
    rows: DataFrame,
    keys: Sequence[str] = ("population", "response"),
    decimals: int | None = None,
    bucket_scale: float | None = BUCKETS_PER_UNIT,
) -> DataFrame:
    """``keys, count, mean, median`` of non-NULL percentages per group (NULL keys dropped).

    ``decimals`` states how many decimals the percentages carry, so the mean
    is summed exactly; None (unrounded input) uses a floating-point mean.
    Groups whose percentages are all NULL have count 0 and NULL mean and median.
    ``bucket_scale`` is passed to ``exact_quantiles``.
    """
    keys = list(keys)
    histogram = group_histogram(rows.filter(keys_present(keys)).select(*keys, "percentage"), keys, "percentage")
    v, c = F.col("percentage"), F.col("_c")
    present = F.when(v.isNotNull(), c)
    groups = histogram.groupBy(*keys).agg(
        F.coalesce(F.sum(present), F.lit(0)).cast("bigint").alias("count"),
        _weighted_mean(v, present, decimals).alias("mean"),
    )
    medians = exact_median(histogram, keys, "percentage", weight="_c", bucket_scale=bucket_scale).drop("n")
    return join_on_keys(groups, medians, keys, "left").select(*keys, "count", "mean", "median")


def mean_frequency_pivot(rows: DataFrame, populations: Sequence[str] = DECLARED_POPULATIONS) -> DataFrame:
    """Mean percentage per declared population and response value, with the population's order."""
    order = F.array_position(F.array(*[F.lit(p) for p in populations]), F.col("population")).cast("int")
    return (
        rows.filter(F.col("population").isin(list(populations)) & F.col("response").isNotNull())
        .groupBy("population", "response")
        .agg(F.avg("percentage").alias("mean_percentage"))
        .select("population", order.alias("population_order"), "response", "mean_percentage")
    )


def arm_values(cohort: DataFrame, keys: Sequence[str] = (), populations: Sequence[str] = DECLARED_POPULATIONS) -> DataFrame:
    """``keys, population, response_group, percentage``: the non-NULL values the two arms are made of."""
    return cohort.filter(
        F.col("population").isin(list(populations))
        & F.col("response_group").isin(RESPONDER, NON_RESPONDER)
        & F.col("percentage").isNotNull()
    ).select(*keys, "population", "response_group", "percentage")


def box_statistics(
    values: DataFrame,
    keys: Sequence[str],
    value: str = "percentage",
    decimals: int | None = 4,
    bucket_scale: float | None = BUCKETS_PER_UNIT,
) -> DataFrame:
    """Box-plot numbers per group: ``n, q1, median, q3, mean, whisker_low, whisker_high, outliers``.

    Quartiles interpolate linearly. The low whisker is the least value at or
    above ``q1 - 1.5 * iqr`` but not above ``q1``; the high whisker the
    greatest value at or below ``q3 + 1.5 * iqr`` but not below ``q3``.
    ``decimals`` states how many decimals the values carry, so the mean is
    summed exactly; None uses a floating-point mean. Everything is computed
    from one checkpointed histogram of the values; ``bucket_scale`` is passed
    to ``exact_quantiles``.
    """
    keys = list(keys)
    v = F.col(value)
    histogram = group_histogram(values.filter(v.isNotNull()).select(*keys, value), keys, value)
    quartiles = exact_quantiles(
        histogram,
        keys,
        value,
        {"q1": 0.25, "median": 0.5, "q3": 0.75},
        {"q1": LINEAR, "median": LINEAR, "q3": LINEAR},
        bucket_scale=bucket_scale,
        weight="_c",
    )
    iqr = F.col("q3") - F.col("q1")
    fences = quartiles.select(
        *keys,
        "n",
        "q1",
        "median",
        "q3",
        (F.col("q1") - F.lit(1.5) * iqr).alias("_low_fence"),
        (F.col("q3") + F.lit(1.5) * iqr).alias("_high_fence"),
    )
    c = F.col("_c")
    reach = (
        join_on_keys(histogram, fences.select(*keys, "_low_fence", "_high_fence"), keys)
        .groupBy(*keys)
        .agg(
            _weighted_mean(v, c, decimals).alias("mean"),
            F.min(F.when(v >= F.col("_low_fence"), v)).alias("_lowest_inside"),
            F.max(F.when(v <= F.col("_high_fence"), v)).alias("_highest_inside"),
            F.coalesce(F.sum(F.when((v < F.col("_low_fence")) | (v > F.col("_high_fence")), c)), F.lit(0))
            .cast("bigint")
            .alias("outliers"),
        )
    )
    stats = join_on_keys(fences, reach, keys)
    low = F.when(F.col("_lowest_inside").isNull() | (F.col("_lowest_inside") > F.col("q1")), F.col("q1")).otherwise(
        F.col("_lowest_inside")
    )
    high = F.when(
        F.col("_highest_inside").isNull() | (F.col("_highest_inside") < F.col("q3")), F.col("q3")
    ).otherwise(F.col("_highest_inside"))
    # No value lies between a fence and its whisker, so the values outside the
    # whiskers are exactly the values outside the fences.
    return stats.select(
        *keys, "n", "q1", "median", "q3", "mean", low.alias("whisker_low"), high.alias("whisker_high"), "outliers"
    )


def box_outliers(values: DataFrame, box: DataFrame, keys: Sequence[str], value: str = "percentage") -> DataFrame:
    """Rows of ``values`` strictly outside their group's whiskers, with ``side`` low or high."""
    v = F.col(value)
    joined = join_on_keys(values.filter(v.isNotNull()), box.select(*keys, "whisker_low", "whisker_high"), keys)
    side = F.when(v < F.col("whisker_low"), F.lit("low")).when(v > F.col("whisker_high"), F.lit("high"))
    return joined.withColumn("side", side).filter(F.col("side").isNotNull())


__all__ = [
    "arm_sample_counts",
    "arm_values",
    "baseline_mean_counts",
    "box_outliers",
    "box_statistics",
    "cohort_metrics",
    "distinct_count_by",
    "facet_values",
    "frequency_summary",
    "male_responder_mean",
    "mean_frequency_pivot",
    "subset_size",
]
