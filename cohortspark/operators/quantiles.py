"""Exact order statistics per group, without gathering a group into one task.

``percentile`` keeps every distinct value of a group in one aggregation buffer,
and one task merges every partition's buffer for that group. That is fine for a
few thousand distinct values and breaks for a group holding a third of a
large table. Here values are first counted per distinct value (combined
map-side), then cut into value buckets. Bucket sizes give each bucket's first
rank; only the buckets that hold a wanted rank are ranked row by row, each in
its own window partition. Every step is a grouped aggregate, a window over a
small per-bucket table, or a window over one bucket.

Values must be finite doubles. ``bucket_scale`` sets the bucket width
(``1 / bucket_scale``). The default, 10,000 buckets per unit, puts every
4-decimal percentage in its own bucket and gives at most 1,000,001 buckets per
group, so one group's bucket table stays small enough for a single task, while
a value range holding a third of all rows is still spread over many buckets.

The per-value histogram is read several times (bucket sizes, then the wanted
buckets), so it is checkpointed once into the shared checkpoint folder; the
large input is scanned a single time. Callers that already pass a
checkpointed histogram (``weight=``) skip that step.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortspark.operators.keys import join_on_keys
from cohortspark.session import materialize

BUCKETS_PER_UNIT = 10_000.0

LINEAR = "linear"
MIDPOINT = "midpoint"


def group_histogram(rows: DataFrame, keys: Sequence[str], value: str, name: str = "_c") -> DataFrame:
    """``keys, value, name``: rows per group and value (NULL values kept), checkpointed."""
    return materialize(rows.groupBy(*keys, value).agg(F.count(F.lit(1)).alias(name)))


def value_histogram(
    values: DataFrame, keys: Sequence[str], value: str, bucket_scale: float, weight: str | None = None
) -> DataFrame:
    """``keys, _v, _c, _b``: count (or summed ``weight``) of each distinct non-NULL value, and its bucket."""
    size = F.sum(weight) if weight else F.count(F.lit(1))
    return (
        values.select(*keys, F.col(value).cast("double").alias("_v"), *([F.col(weight)] if weight else []))
        .filter(F.col("_v").isNotNull() & ~F.isnan("_v"))
        .groupBy(*keys, "_v")
        .agg(size.cast("bigint").alias("_c"))
        .withColumn("_b", F.floor(F.col("_v") * F.lit(bucket_scale)))
    )


def bucket_offsets(histogram: DataFrame, keys: Sequence[str], weights: Sequence[str]) -> DataFrame:
    """Per group and bucket, the bucket's total of each weight and the total of all
    earlier buckets (``<w>_before``), plus the group total (``<w>_group``)."""
    sizes = histogram.groupBy(*keys, "_b").agg(*[F.sum(w).alias(f"{w}_bucket") for w in weights])
    group = Window.partitionBy(*keys)
    earlier = group.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    out = sizes
    for w in weights:
        out = out.withColumn(f"{w}_before", F.coalesce(F.sum(f"{w}_bucket").over(earlier), F.lit(0)))
        out = out.withColumn(f"{w}_group", F.sum(f"{w}_bucket").over(group))
    return out


def _interpolate(low: Column, high: Column, fraction: Column, mode: str) -> Column:
    if mode == MIDPOINT:
        # Mean of the two middle values, as a median of an even count is defined.
        return F.when(fraction == 0, low).otherwise((low + high) / F.lit(2.0))
    if mode != LINEAR:
        raise ValueError(f"unknown interpolation {mode!r}")
    # Linear interpolation written the way NumPy evaluates it, from the nearer end.
    diff = high - low
    return F.when(fraction < 0.5, low + diff * fraction).otherwise(high - diff * (F.lit(1.0) - fraction))


def exact_quantiles(
    values: DataFrame,
    keys: Sequence[str],
    value: str,
    probabilities: Mapping[str, float],
    modes: Mapping[str, str] | None = None,
    bucket_scale: float | None = BUCKETS_PER_UNIT,
    weight: str | None = None,
) -> DataFrame:
    """``keys, n, <name>...``: exact quantiles of ``value`` per group.

    ``bucket_scale=None`` ranks each group's histogram in a single window,
    which suits groups whose number of distinct values is bounded (such as
    4-decimal percentages, at most 1,000,001 per group) and needs fewer
    stages. With ``weight``, each input row stands for ``weight`` equal values (a
    histogram, assumed already materialised); otherwise each row is one value
    and the histogram is built and checkpointed here.

    The quantile at ``p`` lies at 0-based position ``(n - 1) * p`` of the
    sorted values, interpolated between its two neighbours (``linear``, the
    default) or, for ``midpoint``, taken as the mean of the two neighbours when
    the position falls between them. Groups with no non-NULL value are absent.
    """
    keys = list(keys)
    modes = dict(modes or {})
    histogram = value_histogram(values, keys, value, bucket_scale or 1.0, weight)
    if weight is None:
        histogram = materialize(histogram)
    if bucket_scale is None:
        return _single_level_quantiles(histogram, keys, probabilities, modes)
    buckets = bucket_offsets(histogram, keys, ["_c"])
    n = F.col("_c_group")
    positions = {name: (n - 1).cast("double") * F.lit(float(p)) for name, p in probabilities.items()}

    def holds(rank: Column) -> Column:
        return (F.col("_c_before") <= rank) & (rank < F.col("_c_before") + F.col("_c_bucket"))

    wanted = None
    for pos in positions.values():
        term = holds(F.floor(pos)) | holds(F.ceil(pos))
        wanted = term if wanted is None else wanted | term
    needed = buckets.filter(wanted).select(*keys, "_b", "_c_before", "_c_group")

    ranked = join_on_keys(histogram, needed, [*keys, "_b"])
    within = Window.partitionBy(*keys, "_b").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = ranked.withColumn("_last", F.col("_c_before") + F.sum("_c").over(within) - F.lit(1))
    ranked = ranked.withColumn("_first", F.col("_last") - F.col("_c") + F.lit(1))

    def value_at(rank: Column) -> Column:
        return F.max(F.when((F.col("_first") <= rank) & (rank <= F.col("_last")), F.col("_v")))

    aggregates = [F.max("_c_group").alias("n")]
    for name, pos in positions.items():
        aggregates.append(value_at(F.floor(pos)).alias(f"_{name}_low"))
        aggregates.append(value_at(F.ceil(pos)).alias(f"_{name}_high"))
        aggregates.append(F.max(pos - F.floor(pos)).alias(f"_{name}_fraction"))
    grouped = ranked.groupBy(*keys).agg(*aggregates)
    outputs = [
        _interpolate(
            F.col(f"_{name}_low"), F.col(f"_{name}_high"), F.col(f"_{name}_fraction"), modes.get(name, LINEAR)
        ).alias(name)
        for name in positions
    ]
    return grouped.select(*keys, F.col("n").cast("bigint").alias("n"), *outputs)


def _single_level_quantiles(
    histogram: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float], modes: Mapping[str, str]
) -> DataFrame:
    """Quantiles from one running count per group, for groups with a bounded number of distinct values."""
    group = Window.partitionBy(*keys)
    running = group.orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = histogram.withColumn("_last", F.sum("_c").over(running) - F.lit(1)).withColumn(
        "_c_group", F.sum("_c").over(group)
    )
    ranked = ranked.withColumn("_first", F.col("_last") - F.col("_c") + F.lit(1))
    n = F.col("_c_group")
    positions = {name: (n - 1).cast("double") * F.lit(float(p)) for name, p in probabilities.items()}

    def value_at(rank: Column) -> Column:
        return F.max(F.when((F.col("_first") <= rank) & (rank <= F.col("_last")), F.col("_v")))

    aggregates = [F.max("_c_group").alias("n")]
    for name, pos in positions.items():
        aggregates.append(value_at(F.floor(pos)).alias(f"_{name}_low"))
        aggregates.append(value_at(F.ceil(pos)).alias(f"_{name}_high"))
        aggregates.append(F.max(pos - F.floor(pos)).alias(f"_{name}_fraction"))
    grouped = ranked.groupBy(*keys).agg(*aggregates)
    outputs = [
        _interpolate(
            F.col(f"_{name}_low"), F.col(f"_{name}_high"), F.col(f"_{name}_fraction"), modes.get(name, LINEAR)
        ).alias(name)
        for name in positions
    ]
    return grouped.select(*keys, F.col("n").cast("bigint").alias("n"), *outputs)


def exact_median(
    values: DataFrame,
    keys: Sequence[str],
    value: str,
    name: str = "median",
    weight: str | None = None,
    bucket_scale: float | None = BUCKETS_PER_UNIT,
) -> DataFrame:
    """``keys, n, <name>``: the median, with an even count's two middle values averaged."""
    return exact_quantiles(values, keys, value, {name: 0.5}, {name: MIDPOINT}, bucket_scale=bucket_scale, weight=weight)
