"""Integrity checks over the four stored tables.

Rows are grouped by key and laid beside the groups of the table they refer to, so
one pass gives the repeated keys, the missing values and the references of both
sides. The report always lists every check.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortspark.operators.lookup import broadcast_if_small
from cohortspark.sources.tables import StudyTables

INTEGRITY_CHECKS: tuple[str, ...] = (
    "subject_key_repeated",
    "sample_key_repeated",
    "count_key_repeated",
    "required_null",
    "negative_count",
    "sample_without_subject",
    "count_without_sample",
    "count_without_population",
    "sample_without_counts",
)

REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "subjects": ("project", "indication"),
    "samples": ("subject_id", "sample_type", "treatment", "time_from_treatment_start"),
    "cell_counts": ("sample_id", "population_id", "cell_count"),
}


def _rows_without(*columns: str) -> Column:
    """Number of rows in which one of ``columns`` is NULL."""
    return F.count_if(reduce(or_, [F.col(c).isNull() for c in columns])).alias("incomplete")


def _matched(children: DataFrame, parents: DataFrame, key: str) -> DataFrame:
    """Both sides' groups of each key beside each other; a NULL key matches nothing."""
    return children.alias("child").join(parents.alias("parent"), F.col(f"child.{key}") == F.col(f"parent.{key}"), "full_outer")


def _total(value: Column, where: Column | None = None) -> Column:
    return F.coalesce(F.sum(value if where is None else F.when(where, value)), F.lit(0)).cast("bigint")


def sample_checks(tables: StudyTables) -> DataFrame:
    """One row with the checks on counts and on their samples.

    Counts are read once: they are grouped by their key, then by sample, and laid
    beside the samples grouped by theirs.
    """
    known = broadcast_if_small(tables.cell_populations.select("population_id", F.lit(True).alias("known")).dropDuplicates(["population_id"]))
    pairs = tables.cell_counts.groupBy("sample_id", "population_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("cell_count") < 0).alias("negative"), _rows_without(*REQUIRED_COLUMNS["cell_counts"])
    )
    counts = pairs.join(known, "population_id", "left").groupBy("sample_id").agg(
        F.sum("rows").alias("rows"),
        F.count_if(F.col("rows") > 1).alias("repeated"),
        F.sum("negative").alias("negative"),
        F.sum("incomplete").alias("incomplete"),
        F.sum(F.when(F.col("known").isNull(), F.col("rows")).otherwise(0)).alias("unknown"),
    )
    samples = tables.samples.groupBy("sample_id").agg(F.count(F.lit(1)).alias("rows"), _rows_without(*REQUIRED_COLUMNS["samples"]))
    counted, stored = F.col("child.rows"), F.col("parent.rows")
    return _matched(counts, samples, "sample_id").agg(
        F.count_if(stored > 1).alias("sample_key_repeated"),
        _total(F.col("repeated")).alias("count_key_repeated"),
        (_total(F.col("child.incomplete")) + _total(F.col("parent.incomplete"))).alias("required_null"),
        _total(F.col("negative")).alias("negative_count"),
        _total(counted, stored.isNull()).alias("count_without_sample"),
        _total(F.col("unknown")).alias("count_without_population"),
        _total(stored, counted.isNull()).alias("sample_without_counts"),
    )


def subject_checks(tables: StudyTables) -> DataFrame:
    """One row with the checks on subjects and on the samples' references to them."""
    samples = tables.samples.groupBy("subject_id").agg(F.count(F.lit(1)).alias("rows"))
    subjects = tables.subjects.groupBy("subject_id").agg(F.count(F.lit(1)).alias("rows"), _rows_without(*REQUIRED_COLUMNS["subjects"]))
    return _matched(samples, subjects, "subject_id").agg(
        F.count_if(F.col("parent.rows") > 1).alias("subject_key_repeated"),
        _total(F.col("incomplete")).alias("required_null"),
        _total(F.col("child.rows"), F.col("parent.rows").isNull()).alias("sample_without_subject"),
    )


def integrity_report(tables: StudyTables) -> DataFrame:
    """``check, violations``: all nine checks, 0 when clean."""
    long = [checks.unpivot([], checks.columns, "check", "violations") for checks in (sample_checks(tables), subject_checks(tables))]
    summed = long[0].unionByName(long[1]).groupBy("check").agg(F.sum("violations").alias("violations"))
    return summed.orderBy(F.array_position(F.array(*[F.lit(c) for c in INTEGRITY_CHECKS]), F.col("check")))
