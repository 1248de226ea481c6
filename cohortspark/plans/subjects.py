"""Comparisons in which each subject counts once, however many samples it gave.

A subject's value is the mean of its 4-decimal percentages. Sums are kept in
whole ten-thousandths and divided once, so equal means are equal numbers and
tie. Subjects with samples in both response groups belong to neither arm.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortspark.config import BASELINE_TIME, DECLARED_POPULATIONS
from cohortspark.operators.composition import PERCENT_DECIMALS
from cohortspark.operators.mannwhitney import compare_arms
from cohortspark.operators.quantiles import BUCKETS_PER_UNIT
from cohortspark.plans.baseline import analysis_cohort_rows
from cohortspark.sources import StudyTables

UNITS = 10**PERCENT_DECIMALS


def subject_totals(cohort: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """``subject_id, keys, population, response_group, total, n``: sum (in ten-thousandths) and number of percentages."""
    totals = cohort.groupBy("subject_id", *keys, "population").agg(
        F.min("response_group").alias("response_group"),
        F.max("response_group").alias("_other"),
        F.sum(F.round(F.col("percentage") * UNITS).cast("long")).alias("total"),
        F.count("percentage").alias("n"),
    )
    subject = Window.partitionBy("subject_id")
    one_arm = F.min("response_group").over(subject) == F.max("_other").over(subject)
    return totals.withColumn("_one_arm", one_arm).where("_one_arm AND n > 0").drop("_one_arm", "_other")


def statistics_by_subject(cohort: DataFrame) -> DataFrame:
    """The comparison of cohort rows with one value per subject."""
    value = (F.col("total") / (F.col("n") * UNITS)).alias("percentage")
    return compare_arms(subject_totals(cohort).select("population", "response_group", value), bucket_scale=BUCKETS_PER_UNIT)


def changes_from_baseline(cohort: DataFrame) -> DataFrame:
    """``time_from_treatment_start, population, response_group, percentage``: each subject's later means less its baseline mean."""
    time = "time_from_treatment_start"
    totals = subject_totals(cohort, [time])
    start = totals.where(F.col(time) == BASELINE_TIME).select(
        "subject_id", "population", F.col("total").alias("first_total"), F.col("n").alias("first_n")
    )
    later = totals.where(F.col(time) > BASELINE_TIME).join(start, ["subject_id", "population"])
    difference = F.col("total") * F.col("first_n") - F.col("first_total") * F.col("n")
    change = difference / (F.col("n") * F.col("first_n") * UNITS)
    return later.select(time, "population", "response_group", change.alias("percentage"))


def population_statistics_by_subject(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Responders against non-responders per declared population, one value per subject."""
    return statistics_by_subject(analysis_cohort_rows(StudyTables.read(spark, tables_dir)))


def change_from_baseline_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether composition has changed since baseline differently in the two arms, per later time point."""
    cohort = analysis_cohort_rows(StudyTables.read(spark, tables_dir))
    changes = changes_from_baseline(cohort).where(F.col("population").isin(list(DECLARED_POPULATIONS)))
    return compare_arms(changes, ["time_from_treatment_start"], bucket_scale=BUCKETS_PER_UNIT)
