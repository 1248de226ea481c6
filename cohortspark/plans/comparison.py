"""Responder against non-responder comparison jobs.

Arms are the non-NULL 4-decimal percentages of analysis-cohort rows of each
declared population, split by response group. Repeat samples of one subject
are separate values: the tests treat samples as independent.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortspark.operators import cohorts
from cohortspark.operators import composition as comp
from cohortspark.operators import mannwhitney as mw
from cohortspark.operators import sheet as sh
from cohortspark.operators import summaries
from cohortspark.operators.interim import look_histograms, look_lines, monthly_looks
from cohortspark.plans.baseline import ANALYSIS_COHORT_SQL, analysis_cohort_rows
from cohortspark.session import materialize, output_path
from cohortspark.sources import StudyTables, read_sheet, write_summary

# Arm values of the analysis cohort, as DuckDB SQL.
_ARMS_SQL = f"""(SELECT population, response_group, percentage FROM ({ANALYSIS_COHORT_SQL})
  WHERE percentage IS NOT NULL
    AND population IN ('b_cell', 'cd8_t_cell', 'cd4_t_cell', 'nk_cell', 'monocyte'))"""
_DECLARED_SQL = "(VALUES ('b_cell'), ('cd8_t_cell'), ('cd4_t_cell'), ('nk_cell'), ('monocyte')) AS d(population)"

# Arm sizes and medians per declared population, as DuckDB SQL.
ARM_MEDIANS_SQL = f"""
WITH a AS {_ARMS_SQL},
m AS (
  SELECT population,
         count(*) FILTER (WHERE response_group = 'Responder') AS responder_n,
         count(*) FILTER (WHERE response_group = 'Non-responder') AS non_responder_n,
         median(percentage) FILTER (WHERE response_group = 'Responder') AS responder_median_pct,
         median(percentage) FILTER (WHERE response_group = 'Non-responder') AS non_responder_median_pct
  FROM a GROUP BY population)
SELECT d.population, coalesce(responder_n, 0) AS responder_n, coalesce(non_responder_n, 0) AS non_responder_n,
       responder_median_pct, non_responder_median_pct,
       responder_median_pct - non_responder_median_pct AS median_difference_pct
FROM {_DECLARED_SQL} LEFT JOIN m USING (population)
"""

# Responder U by pair counting and the pooled tie term, as DuckDB SQL.
MANN_WHITNEY_U_SQL = f"""
WITH a AS {_ARMS_SQL},
h AS (SELECT population, percentage AS v,
             count(*) FILTER (WHERE response_group = 'Responder') AS a,
             count(*) FILTER (WHERE response_group = 'Non-responder') AS b
      FROM a GROUP BY population, percentage),
c AS (SELECT *, coalesce(sum(b) OVER (PARTITION BY population ORDER BY v
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM h),
s AS (SELECT population, sum(a) AS n1, sum(b) AS n2, sum(a * (below + b / 2.0)) AS u,
             sum(CAST(a + b AS DOUBLE) ** 3 - (a + b)) AS tie_term FROM c GROUP BY population)
SELECT d.population, CAST(coalesce(n1, 0) AS BIGINT) AS n1, CAST(coalesce(n2, 0) AS BIGINT) AS n2,
       CASE WHEN n1 > 0 AND n2 > 0 THEN CAST(u AS DOUBLE) END AS u,
       CASE WHEN n1 > 0 AND n2 > 0 THEN CAST(tie_term AS DOUBLE) END AS tie_term
FROM {_DECLARED_SQL} LEFT JOIN s USING (population)
"""


def _arms(tables: StudyTables, keys: Sequence[str] = ()) -> DataFrame:
    return summaries.arm_values(analysis_cohort_rows(tables), keys)


def comparison_of(cohort: DataFrame, keys: Sequence[str] = (), extra: Sequence[str] = ()) -> DataFrame:
    """The comparison table of cohort rows, per group of ``keys``."""
    rows = cohort.select(*keys, "population", "response_group", "percentage")
    return mw.compare_arms(rows, keys, extra=extra)


def population_comparison(tables: StudyTables, extra: Sequence[str] = ()) -> DataFrame:
    """The comparison table of the study cohort: five rows, one per declared population."""
    return comparison_of(analysis_cohort_rows(tables), extra=extra)


def arm_medians(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arm sizes and medians per declared population, and their difference."""
    table = population_comparison(StudyTables.read(spark, tables_dir))
    return table.select(
        "population",
        "responder_n",
        "non_responder_n",
        "responder_median_pct",
        "non_responder_median_pct",
        "median_difference_pct",
    )


def mann_whitney_u(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Responder U and tie term per declared population (always five rows)."""
    arms = _arms(StudyTables.read(spark, tables_dir))
    # 4-decimal percentages: at most 1,000,001 distinct values per test, ranked in one window.
    u = mw.mann_whitney_u(arms, ["population"], bucket_scale=None)
    frame = mw.report_frame(spark.range(1).select())
    joined = frame.join(u, "population", "left")
    return joined.select(
        "population",
        F.coalesce(F.col("n1"), F.lit(0)).cast("bigint").alias("n1"),
        F.coalesce(F.col("n2"), F.lit(0)).cast("bigint").alias("n2"),
        "u",
        "tie_term",
    )


def mann_whitney_p(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two-sided p-value and its method per declared population."""
    return mw.with_p_values(mann_whitney_u(spark, tables_dir)).select("population", "u", "p_value", "method")


def benjamini_hochberg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """FDR-adjusted p-values of the five population tests."""
    p = mann_whitney_p(spark, tables_dir)
    return mw.benjamini_hochberg(p, []).select("population", "p_value", "fdr_adjusted_p_value")


def population_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The comparison table, written to ``part3_population_statistics`` ordered by adjusted p."""
    table = population_comparison(StudyTables.read(spark, tables_dir)).orderBy(
        F.col("fdr_adjusted_p_value").asc_nulls_last(), "population"
    )
    return write_summary(table, output_path(spark, "part3_population_statistics"))


def significant_populations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Populations whose difference survives FDR control, by adjusted p."""
    table = population_comparison(StudyTables.read(spark, tables_dir))
    return table.filter(F.col("significant_at_fdr_0_05")).orderBy("fdr_adjusted_p_value", "population")


def _fixed(value: float | None, digits: int) -> str:
    return "nan" if value is None or pd.isna(value) else format(float(value), f".{digits}f")


def _general(value: float | None, digits: int) -> str:
    return "nan" if value is None or pd.isna(value) else format(float(value), f".{digits}g")


@F.pandas_udf(T.StringType())
def interpretation_message(
    population: pd.Series, significance: pd.Series, difference: pd.Series, direction: pd.Series, adjusted: pd.Series
) -> pd.Series:
    """Readable line per comparison row, formatted as Python formats numbers."""
    return pd.Series(
        [
            f"{p}: {s}; median difference = {_fixed(d, 3)} percentage points ({r}); FDR-adjusted p = {_general(q, 4)}"
            for p, s, d, r, q in zip(population, significance, difference, direction, adjusted, strict=True)
        ]
    )


def interpret(table: DataFrame) -> DataFrame:
    """``population, direction, significance, message`` for comparison rows."""
    direction = mw.direction_of(F.col("median_difference_pct"))
    significance = F.when(F.col("significant_at_fdr_0_05"), F.lit("significant")).otherwise(F.lit("not significant"))
    labelled = table.withColumn("direction", direction).withColumn("significance", significance)
    return labelled.select(
        "population",
        "direction",
        "significance",
        interpretation_message(
            "population", "significance", "median_difference_pct", "direction", "fdr_adjusted_p_value"
        ).alias("message"),
    )


def population_interpretation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One readable line per population: significance, median difference, direction, adjusted p."""
    return interpret(population_comparison(StudyTables.read(spark, tables_dir)))


def box_statistics_of(cohort: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    values = summaries.arm_values(cohort, keys)
    # 4-decimal percentages: at most 1,000,001 distinct values per arm, ranked in one window.
    return summaries.box_statistics(
        values, [*keys, "population", "response_group"], decimals=comp.PERCENT_DECIMALS, bucket_scale=None
    )


def outliers_of(cohort: DataFrame, box: DataFrame) -> DataFrame:
    values = summaries.arm_values(cohort, ["sample"])
    out = summaries.box_outliers(values, box, ["population", "response_group"])
    return out.select("sample", "population", "response_group", "percentage", "side")


def response_box_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box-plot numbers per declared population and response arm."""
    return box_statistics_of(analysis_cohort_rows(StudyTables.read(spark, tables_dir)))


def box_statistics_by_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box-plot numbers per project, declared population and response arm, to spot sites with unusual composition."""
    return box_statistics_of(analysis_cohort_rows(StudyTables.read(spark, tables_dir)), ["project"])


def box_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cohort samples beyond the whiskers of their population and arm."""
    cohort = analysis_cohort_rows(StudyTables.read(spark, tables_dir))
    return outliers_of(cohort, box_statistics_of(cohort))


def _grouped_statistics(cohort: DataFrame, keys: Sequence[str]) -> DataFrame:
    return comparison_of(cohort, keys)


def statistics_by_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The comparison run separately within every project of the analysis cohort."""
    return _grouped_statistics(analysis_cohort_rows(StudyTables.read(spark, tables_dir)), ["project"])


def statistics_by_timepoint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The comparison run separately at every time point of the analysis cohort."""
    return _grouped_statistics(
        analysis_cohort_rows(StudyTables.read(spark, tables_dir)), ["time_from_treatment_start"]
    )


def cohort_grid_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The comparison for every indication, treatment and sample type combination."""
    tables = StudyTables.read(spark, tables_dir)
    rows = comp.cell_frequencies(tables, sample_filter=cohorts.response_condition())
    rows = cohorts.label_response_groups(rows).select(
        F.lower("indication").alias("indication"),
        F.lower("treatment").alias("treatment"),
        F.upper("sample_type").alias("sample_type"),
        "sample",
        "population",
        "response_group",
        "percentage",
    )
    return _grouped_statistics(rows, ["indication", "treatment", "sample_type"])


def interim_analyses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The comparison as of each month's end, from the sheets received by then, to see when findings emerge."""
    valid = materialize(look_lines(read_sheet(spark, tables_dir)))
    looks = monthly_looks(valid)
    return mw.compare_histograms(materialize(look_histograms(valid, looks)), looks)
