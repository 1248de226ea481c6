"""Composition jobs: the denormalised count table and per-sample percentages.

Each job takes a session and the folder holding the stored tables
(``<tables_dir>/<table>.parquet``) and returns a lazy DataFrame. Jobs whose
result is a study output also write it as a CSV folder under the session's
output folder (``cohortspark.session.output_root``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.operators import composition as comp
from cohortspark.operators.summaries import frequency_summary
from cohortspark.session import output_path
from cohortspark.sources import StudyTables, keep_rows, write_csv

PREVIEW_ROWS = 5

# The joined rows of counts, samples, subjects and populations, as DuckDB SQL.
JOINED_COUNTS_SQL = """
SELECT s.sample_id AS sample, sub.subject_id, sub.project, sub.indication, sub.gender,
       s.treatment, s.sample_type, s.response, s.time_from_treatment_start,
       p.population_name AS population, c.cell_count AS count
FROM cell_counts c
JOIN samples s ON s.sample_id = c.sample_id
JOIN subjects sub ON sub.subject_id = s.subject_id
JOIN cell_populations p ON p.population_id = c.population_id
"""

# Composition table with 4-decimal percentages, as DuckDB SQL.
CELL_FREQUENCIES_SQL = f"""
WITH j AS ({JOINED_COUNTS_SQL}),
t AS (SELECT *, CAST(sum(count) OVER (PARTITION BY sample) AS BIGINT) AS total_count FROM j)
SELECT sample, subject_id, project, indication, gender, treatment, sample_type, response,
       time_from_treatment_start, total_count, population, count,
       CASE WHEN total_count = 0 THEN NULL
            ELSE round_even(CAST(100 * count AS DOUBLE) / total_count * 10000, 0) / 10000 END AS percentage
FROM t
"""

# Composition table with unrounded percentages, as DuckDB SQL.
CELL_FREQUENCIES_UNROUNDED_SQL = f"""
WITH j AS ({JOINED_COUNTS_SQL}),
t AS (SELECT *, CAST(sum(count) OVER (PARTITION BY sample) AS BIGINT) AS total_count FROM j)
SELECT sample, subject_id, project, indication, gender, treatment, sample_type, response,
       time_from_treatment_start, total_count, population, count,
       CASE WHEN total_count = 0 THEN NULL ELSE CAST(100 * count AS DOUBLE) / total_count END AS percentage
FROM t
"""

DENORMALIZED_COUNTS_SQL = JOINED_COUNTS_SQL

# Counts with population names, as DuckDB SQL.
NAMED_COUNTS_SQL = """
SELECT c.sample_id AS sample, p.population_name AS population, c.cell_count AS count
FROM cell_counts c JOIN cell_populations p ON p.population_id = c.population_id
"""

# Per-sample totals over joined rows, as DuckDB SQL.
SAMPLE_TOTALS_SQL = f"""
SELECT sample, CAST(sum(count) AS BIGINT) AS total_count, count(*) AS populations
FROM ({JOINED_COUNTS_SQL}) GROUP BY sample
"""

# Overview frequency table from counts and names alone, as DuckDB SQL.
SAMPLE_FREQUENCY_TABLE_SQL = f"""
WITH t AS (SELECT *, CAST(sum(count) OVER (PARTITION BY sample) AS BIGINT) AS total_count FROM ({NAMED_COUNTS_SQL}))
SELECT sample, total_count, population, count,
       CASE WHEN total_count = 0 THEN NULL
            ELSE round_even(CAST(100 * count AS DOUBLE) / total_count * 10000, 0) / 10000 END AS percentage
FROM t
"""

# First rows of the overview table in sample, population order, as DuckDB SQL.
FREQUENCY_PREVIEW_SQL = f"""
SELECT * FROM ({SAMPLE_FREQUENCY_TABLE_SQL}) ORDER BY sample, population LIMIT {PREVIEW_ROWS}
"""

# Samples whose joined counts are all zero, as DuckDB SQL.
ZERO_TOTAL_SAMPLES_SQL = f"""
SELECT sample, count(*) AS populations, any_value(project) AS project, any_value(treatment) AS treatment,
       any_value(time_from_treatment_start) AS time_from_treatment_start
FROM ({JOINED_COUNTS_SQL}) GROUP BY sample HAVING max(count) = 0
"""

# Stored samples lacking a declared population's count, as DuckDB SQL.
SAMPLES_MISSING_POPULATIONS_SQL = """
WITH d(population) AS (VALUES ('b_cell'), ('cd8_t_cell'), ('cd4_t_cell'), ('nk_cell'), ('monocyte'))
SELECT s.sample_id, d.population
FROM samples s, d
WHERE NOT EXISTS (
  SELECT 1 FROM cell_counts c JOIN cell_populations p ON p.population_id = c.population_id
  WHERE c.sample_id = s.sample_id AND p.population_name = d.population)
"""

# Per project and population: samples with a share, their mean and median share, as DuckDB SQL.
FREQUENCY_SUMMARY_BY_PROJECT_SQL = f"""
SELECT project, population, count(percentage) AS samples,
       avg(percentage) AS mean_percentage, median(percentage) AS median_percentage
FROM ({CELL_FREQUENCIES_SQL}) GROUP BY project, population
"""


def cell_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Composition table (4-decimal percentages), written to ``part2_cell_frequencies``."""
    frequencies = keep_rows(comp.cell_frequencies(StudyTables.read(spark, tables_dir)))
    write_csv(frequencies, output_path(spark, "part2_cell_frequencies"))
    return frequencies


def cell_frequencies_unrounded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Composition table with unrounded percentages, as the exploration views use it."""
    return comp.cell_frequencies(StudyTables.read(spark, tables_dir), decimals=None)


def denormalized_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each count with every attribute used for cohort selection."""
    return comp.denormalized_counts(StudyTables.read(spark, tables_dir))


def named_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored count with its population name."""
    tables = StudyTables.read(spark, tables_dir)
    return comp.named_counts(tables.cell_counts, tables.cell_populations)


def sample_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total count and number of joined populations of every sample."""
    return comp.sample_totals(StudyTables.read(spark, tables_dir))


def sample_frequency_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overview percentages from counts and population names alone."""
    tables = StudyTables.read(spark, tables_dir)
    return comp.sample_frequency_table(tables.cell_counts, tables.cell_populations)


def frequency_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first rows of the overview table in sample and population order."""
    tables = StudyTables.read(spark, tables_dir)
    return comp.first_frequencies(tables.cell_counts, tables.cell_populations, PREVIEW_ROWS)


def zero_total_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Samples whose counts are all zero."""
    return comp.zero_total_samples(StudyTables.read(spark, tables_dir))


def samples_missing_populations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored samples lacking one of the declared populations."""
    tables = StudyTables.read(spark, tables_dir)
    return comp.samples_missing_populations(tables.samples, tables.cell_counts, tables.cell_populations)


def frequency_summary_by_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per project and population: samples with a share, mean and median share."""
    frequencies = comp.cell_frequencies(StudyTables.read(spark, tables_dir))
    # 4-decimal percentages: a bounded number of distinct values per group, ranked in one window.
    summary = frequency_summary(
        frequencies, ["project", "population"], decimals=comp.PERCENT_DECIMALS, bucket_scale=None
    )
    return summary.select(
        "project",
        "population",
        F.col("count").alias("samples"),
        F.col("mean").alias("mean_percentage"),
        F.col("median").alias("median_percentage"),
    )
