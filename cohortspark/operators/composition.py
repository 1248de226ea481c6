"""Composition: each cell population's share of its sample.

The stored tables are normalised: one row per sample and population in
``cell_counts``, with sample, subject and population attributes in their own
tables. These operators denormalise them and compute every sample's total and
each population's percentage of it.

Totals are taken over all of a sample's joined populations before any row
filter, so a percentage never depends on which populations a query keeps.
Sample-level filters (on sample or subject attributes) can be applied before
the totals without changing them, because all rows of one sample share those
attributes; ``sample_filter`` does that so the count rows of other samples are
never joined or shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortspark.config import DECLARED_POPULATIONS
from cohortspark.functions import percentage_of, round_half_even
from cohortspark.operators.lookup import broadcast_if_small
from cohortspark.sources.tables import StudyTables

SAMPLE_ATTRIBUTES: tuple[str, ...] = (
    "sample",
    "subject_id",
    "project",
    "indication",
    "gender",
    "treatment",
    "sample_type",
    "response",
    "time_from_treatment_start",
)
DENORMALIZED_COLUMNS: tuple[str, ...] = (*SAMPLE_ATTRIBUTES, "population", "count")
FREQUENCY_COLUMNS: tuple[str, ...] = (*SAMPLE_ATTRIBUTES, "total_count", "population", "count", "percentage")
OVERVIEW_COLUMNS: tuple[str, ...] = ("sample", "total_count", "population", "count", "percentage")

PERCENT_DECIMALS = 4


def population_lookup(spark, populations: Sequence[str] = DECLARED_POPULATIONS) -> DataFrame:
    """``population_id, population_name``: ids 1..n in declared order, for a new store."""
    names = F.array(*[F.lit(p) for p in populations])
    return spark.range(1).select(F.posexplode(names).alias("pos", "population_name")).select(
        (F.col("pos") + 1).cast("bigint").alias("population_id"), "population_name"
    )


def sample_attributes(samples: DataFrame, subjects: DataFrame) -> DataFrame:
    """One row per sample whose subject is stored, with its cohort attributes."""
    return samples.join(subjects, "subject_id").select(
        F.col("sample_id").alias("sample"),
        "subject_id",
        "project",
        "indication",
        "gender",
        "treatment",
        "sample_type",
        "response",
        "time_from_treatment_start",
    )


def named_counts(cell_counts: DataFrame, cell_populations: DataFrame) -> DataFrame:
    """``sample, population, count``: counts whose population id is known, named."""
    populations = broadcast_if_small(cell_populations.select("population_id", "population_name"))
    return cell_counts.join(populations, "population_id").select(
        F.col("sample_id").alias("sample"),
        F.col("population_name").alias("population"),
        F.col("cell_count").alias("count"),
    )


def denormalized_counts(tables: StudyTables, sample_filter: Column | None = None) -> DataFrame:
    """Every count with its sample, subject and population attributes (inner joins).

    ``sample_filter`` is a condition on sample or subject attributes, applied
    to the sample table before the large join.
    """
    attributes = sample_attributes(tables.samples, tables.subjects)
    if sample_filter is not None:
        attributes = attributes.filter(sample_filter)
    counts = named_counts(tables.cell_counts, tables.cell_populations)
    return counts.join(attributes, "sample").select(*DENORMALIZED_COLUMNS)


def with_percentages(rows: DataFrame, decimals: int | None = PERCENT_DECIMALS) -> DataFrame:
    """Add ``total_count`` (sum of ``count`` over the sample) and ``percentage``.

    ``percentage`` is ``100 * count / total_count`` rounded half to even to
    ``decimals`` places (unrounded when ``decimals`` is None), NULL when the
    total is 0.
    """
    by_sample = Window.partitionBy("sample")
    total = F.sum("count").over(by_sample)
    with_total = rows.withColumn("total_count", total)
    share = percentage_of(F.col("count"), F.col("total_count"))
    if decimals is not None:
        share = round_half_even(share, decimals)
    return with_total.withColumn("percentage", share)


def cell_frequencies(
    tables: StudyTables,
    sample_filter: Column | None = None,
    decimals: int | None = PERCENT_DECIMALS,
) -> DataFrame:
    """The composition table: one row per joined count with its sample's attributes,
    total and percentage."""
    rows = denormalized_counts(tables, sample_filter)
    return with_percentages(rows, decimals).select(*FREQUENCY_COLUMNS)


def sample_frequency_table(
    cell_counts: DataFrame, cell_populations: DataFrame, decimals: int | None = PERCENT_DECIMALS
) -> DataFrame:
    """Percentages from counts and population names alone, kept for samples not in the store."""
    return with_percentages(named_counts(cell_counts, cell_populations), decimals).select(*OVERVIEW_COLUMNS)


def first_frequencies(cell_counts: DataFrame, cell_populations: DataFrame, rows: int) -> DataFrame:
    """The first ``rows`` rows of ``sample_frequency_table`` by sample, then population.

    The rows are picked before any total is taken, so only the counts of their
    samples are grouped, not the whole table.
    """
    order = ["sample", "population"]
    picked = named_counts(cell_counts, cell_populations).orderBy(*order).limit(rows).select(F.col("sample").alias("sample_id"))
    # At most ``rows`` rows.
    counts = cell_counts.join(F.broadcast(picked), "sample_id", "left_semi")
    return sample_frequency_table(counts, cell_populations).orderBy(*order).limit(rows)


def sample_totals(tables: StudyTables) -> DataFrame:
    """``sample, total_count, populations`` over each sample's joined counts."""
    return (
        denormalized_counts(tables)
        .groupBy("sample")
        .agg(F.sum("count").alias("total_count"), F.count(F.lit(1)).alias("populations"))
    )


def zero_total_samples(tables: StudyTables) -> DataFrame:
    """Samples whose joined counts are all zero, so their percentages are undefined."""
    return (
        denormalized_counts(tables)
        .groupBy("sample", "project", "treatment", "time_from_treatment_start")
        .agg(F.count(F.lit(1)).alias("populations"), F.max("count").alias("_largest"))
        .filter(F.col("_largest") == 0)
        .select("sample", "populations", "project", "treatment", "time_from_treatment_start")
    )


def samples_missing_populations(
    samples: DataFrame,
    cell_counts: DataFrame,
    cell_populations: DataFrame,
    populations: Sequence[str] = DECLARED_POPULATIONS,
) -> DataFrame:
    """``sample_id, population`` for each stored sample and declared population without a count."""
    declared = F.array(*[F.lit(p) for p in populations])
    wanted = samples.select("sample_id", F.explode(declared).alias("population"))
    lookup = broadcast_if_small(
        cell_populations.filter(F.col("population_name").isin(list(populations))).select(
            "population_id", F.col("population_name").alias("population")
        )
    )
    present = cell_counts.select("sample_id", "population_id").join(lookup, "population_id")
    return wanted.join(present.select("sample_id", "population"), ["sample_id", "population"], "left_anti")
