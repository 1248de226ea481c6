"""Response-cohort and baseline-subset jobs.

The analysis cohort is the melanoma, miraclib, PBMC samples with a ``yes`` or
``no`` response at any time point. The baseline subset is the same indication,
treatment and sample type at time 0, ``b_cell`` rows only, any response. Both
cohort conditions are on sample attributes and are applied to the sample table
before the count join; the per-sample totals are unaffected by that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.config import BASELINE_POPULATION, NON_RESPONDER, RESPONDER, STUDY_COHORT, CohortSpec
from cohortspark.operators import cohorts
from cohortspark.operators import composition as comp
from cohortspark.operators import summaries
from cohortspark.plans.composition import CELL_FREQUENCIES_SQL
from cohortspark.session import output_path
from cohortspark.sources import StudyTables, keep_rows, write_csv, write_summary

# The study cohort and baseline predicates, as DuckDB SQL conditions.
_COHORT_SQL = "lower(indication) = 'melanoma' AND lower(treatment) = 'miraclib' AND upper(sample_type) = 'PBMC'"
_BASELINE_SQL = f"{_COHORT_SQL} AND time_from_treatment_start = 0 AND population = 'b_cell'"

# Analysis cohort with response groups, as DuckDB SQL.
ANALYSIS_COHORT_SQL = f"""
SELECT *, CASE response WHEN 'yes' THEN 'Responder' WHEN 'no' THEN 'Non-responder' END AS response_group
FROM ({CELL_FREQUENCIES_SQL}) WHERE {_COHORT_SQL} AND response IN ('yes', 'no')
"""

# Baseline b_cell rows of the cohort, as DuckDB SQL.
BASELINE_SUBSET_SQL = f"SELECT * FROM ({CELL_FREQUENCIES_SQL}) WHERE {_BASELINE_SQL}"

# One row per baseline sample with its b_cell count, as DuckDB SQL.
BASELINE_B_CELL_COUNTS_SQL = f"""
SELECT sample, subject_id, project, indication, gender, treatment, sample_type, response,
       time_from_treatment_start, count AS b_cell_count
FROM ({BASELINE_SUBSET_SQL})
"""

# Baseline samples per project, as DuckDB SQL.
BASELINE_SAMPLES_BY_PROJECT_SQL = f"""
SELECT project, count(DISTINCT sample) AS sample_count FROM ({BASELINE_SUBSET_SQL})
WHERE project IS NOT NULL GROUP BY project ORDER BY project
"""

# Baseline subjects per raw response value, as DuckDB SQL.
BASELINE_SUBJECTS_BY_RESPONSE_SQL = f"""
SELECT response, count(DISTINCT subject_id) AS subject_count FROM ({BASELINE_SUBSET_SQL})
WHERE response IS NOT NULL GROUP BY response ORDER BY response
"""

# Baseline subjects per raw gender value, as DuckDB SQL.
BASELINE_SUBJECTS_BY_GENDER_SQL = f"""
SELECT gender, count(DISTINCT subject_id) AS subject_count FROM ({BASELINE_SUBSET_SQL})
WHERE gender IS NOT NULL GROUP BY gender ORDER BY gender
"""

# Mean baseline b_cell count of male responders, as DuckDB SQL.
MALE_RESPONDER_B_CELL_MEAN_SQL = f"""
SELECT 'melanoma male responders, PBMC, miraclib, baseline' AS subset, 'b_cell' AS population,
       round_even(avg(count) FILTER (WHERE upper(gender) = 'M' AND lower(response) = 'yes') * 100, 0) / 100
         AS average_count
FROM ({BASELINE_SUBSET_SQL})
"""

# Baseline subset size in long form, as DuckDB SQL.
BASELINE_SUBSET_SIZE_SQL = f"""
SELECT 'samples' AS metric, count(DISTINCT sample) AS count FROM ({BASELINE_B_CELL_COUNTS_SQL})
UNION ALL
SELECT 'subjects', count(DISTINCT subject_id) FROM ({BASELINE_B_CELL_COUNTS_SQL})
"""

# Distinct samples per population and arm of the analysis cohort, as DuckDB SQL.
ARM_SAMPLE_COUNTS_SQL = f"""
SELECT population, response_group, count(DISTINCT sample) AS samples
FROM ({ANALYSIS_COHORT_SQL}) GROUP BY population, response_group
"""

# Mean baseline count per population, gender group and response group, as DuckDB SQL.
BASELINE_MEAN_COUNTS_SQL = f"""
SELECT population, upper(gender) AS gender_group, lower(response) AS response_group, count(*) AS samples,
       round_even(avg(count) * 100, 0) / 100 AS average_count
FROM ({CELL_FREQUENCIES_SQL})
WHERE {_COHORT_SQL} AND time_from_treatment_start = 0 AND gender IS NOT NULL AND response IS NOT NULL
GROUP BY ALL
"""


def _tables(spark: SparkSession, tables_dir: str) -> StudyTables:
    return StudyTables.read(spark, tables_dir)


def analysis_cohort_rows(tables: StudyTables, spec: CohortSpec = STUDY_COHORT) -> DataFrame:
    """Analysis cohort rows with ``response_group``; totals cover all populations."""
    rows = comp.cell_frequencies(tables, sample_filter=cohorts.analysis_condition(spec))
    return cohorts.label_response_groups(rows)


def baseline_rows(
    tables: StudyTables, population: str | None = BASELINE_POPULATION, spec: CohortSpec = STUDY_COHORT
) -> DataFrame:
    """Baseline cohort rows of ``population`` (all populations when None)."""
    rows = comp.cell_frequencies(tables, sample_filter=cohorts.baseline_condition(spec))
    if population is not None:
        rows = rows.filter(F.col("population") == F.lit(population))
    return rows


def analysis_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Analysis cohort, written to ``part3_analysis_cohort``."""
    rows = keep_rows(analysis_cohort_rows(_tables(spark, tables_dir)))
    write_csv(rows, output_path(spark, "part3_analysis_cohort"))
    return rows


def baseline_subset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Baseline b_cell subset, written to ``part4_baseline_subset``."""
    rows = keep_rows(baseline_rows(_tables(spark, tables_dir)))
    write_csv(rows, output_path(spark, "part4_baseline_subset"))
    return rows


def b_cell_counts(baseline: DataFrame) -> DataFrame:
    return baseline.select(
        "sample",
        "subject_id",
        "project",
        "indication",
        "gender",
        "treatment",
        "sample_type",
        "response",
        "time_from_treatment_start",
        F.col("count").alias("b_cell_count"),
    )


def baseline_b_cell_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per baseline sample with its subject metadata and b_cell count."""
    return b_cell_counts(baseline_rows(_tables(spark, tables_dir)))


def samples_by_project(baseline: DataFrame) -> DataFrame:
    return summaries.distinct_count_by(baseline, "project", "sample", "sample_count").orderBy("project")


def subjects_by_response(baseline: DataFrame) -> DataFrame:
    return summaries.distinct_count_by(baseline, "response", "subject_id", "subject_count").orderBy("response")


def subjects_by_gender(baseline: DataFrame) -> DataFrame:
    return summaries.distinct_count_by(baseline, "gender", "subject_id", "subject_count").orderBy("gender")


def baseline_samples_by_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct baseline samples per project, written to ``part4_samples_by_project``."""
    result = samples_by_project(baseline_rows(_tables(spark, tables_dir)))
    return write_summary(result, output_path(spark, "part4_samples_by_project"))


def baseline_subjects_by_response(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct baseline subjects per response, written to ``part4_subjects_by_response``."""
    result = subjects_by_response(baseline_rows(_tables(spark, tables_dir)))
    return write_summary(result, output_path(spark, "part4_subjects_by_response"))


def baseline_subjects_by_gender(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct baseline subjects per gender, written to ``part4_subjects_by_gender``."""
    result = subjects_by_gender(baseline_rows(_tables(spark, tables_dir)))
    return write_summary(result, output_path(spark, "part4_subjects_by_gender"))


def male_responder_b_cell_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean baseline b_cell count of male responders, written to
    ``part4_average_b_cells_male_responders``."""
    result = summaries.male_responder_mean(baseline_rows(_tables(spark, tables_dir)))
    return write_summary(result, output_path(spark, "part4_average_b_cells_male_responders"))


def baseline_subset_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct samples and subjects of the baseline subset, in long form."""
    return summaries.subset_size(baseline_b_cell_counts(spark, tables_dir))


def arm_sample_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct samples per population and response group of the analysis cohort."""
    return summaries.arm_sample_counts(analysis_cohort_rows(_tables(spark, tables_dir)))


def arm_sample_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct samples per population, one column per response arm; an absent pair is NULL, not 0."""
    counts = summaries.arm_sample_counts(analysis_cohort_rows(_tables(spark, tables_dir)))
    return (
        counts.groupBy("population")
        .pivot("response_group", [RESPONDER, NON_RESPONDER])
        .agg(F.first("samples"))
        .withColumnRenamed(RESPONDER, "responder_samples")
        .withColumnRenamed(NON_RESPONDER, "non_responder_samples")
    )


def baseline_mean_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean baseline count of every population by gender and response."""
    return summaries.baseline_mean_counts(baseline_rows(_tables(spark, tables_dir), population=None))
