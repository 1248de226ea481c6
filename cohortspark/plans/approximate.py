"""Approximate summaries for cohorts and stores too large for exact quantiles.

Quantiles use Spark's mergeable quantile sketch (``percentile_approx``) with a
relative rank error of ``1 / QUANTILE_ACCURACY``; distinct counts use
HyperLogLog sketches of ``2 ** DISTINCT_LOG_REGISTERS`` registers. Both are
combined map-side, so a hot group costs no more than a small one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.operators import cohorts
from cohortspark.operators import composition as comp
from cohortspark.operators import summaries
from cohortspark.plans.baseline import analysis_cohort_rows
from cohortspark.sources import StudyTables, read_sheet

QUANTILE_ACCURACY = 10_000
DISTINCT_LOG_REGISTERS = 14


def approx_arm_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartiles of each declared population's arm percentages."""
    arms = summaries.arm_values(analysis_cohort_rows(StudyTables.read(spark, tables_dir)))
    sketch = F.percentile_approx("percentage", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    grouped = arms.groupBy("population", "response_group").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"), sketch.alias("_q")
    )
    return grouped.select(
        "population",
        "response_group",
        "n",
        F.col("_q")[0].alias("q1"),
        F.col("_q")[1].alias("median"),
        F.col("_q")[2].alias("q3"),
    )


def approx_distinct_by(rows: DataFrame, key: str, entity: str) -> DataFrame:
    """``key, lines, estimate``: rows and estimated distinct non-NULL ``entity`` values per ``key``.

    One HyperLogLog sketch of ``2 ** DISTINCT_LOG_REGISTERS`` registers per
    group, small or large; its relative standard error is below 1%.
    """
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg(entity, DISTINCT_LOG_REGISTERS))
    return rows.groupBy(key).agg(F.count(F.lit(1)).cast("bigint").alias("lines"), F.coalesce(estimate, F.lit(0)).cast("bigint").alias("estimate"))


def approx_subjects_by_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and approximate distinct subjects per project across all uploaded sheets."""
    sheet = read_sheet(spark, tables_dir).filter(F.col("project").isNotNull()).select("project", "subject")
    return approx_distinct_by(sheet, "project", "subject").withColumnRenamed("estimate", "subjects")


def approx_population_medians_by_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median percentage per project, population and response."""
    rows = comp.cell_frequencies(StudyTables.read(spark, tables_dir), sample_filter=cohorts.response_condition())
    rows = rows.filter(F.col("percentage").isNotNull())
    return rows.groupBy("project", "population", "response").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.percentile_approx("percentage", 0.5, QUANTILE_ACCURACY).alias("median"),
    )
