"""The study run end to end.

Loads new sheets first when given (stopping if the load fails), computes the
composition table once, feeds the response analysis and the baseline
summaries from it, and writes every output as a CSV folder.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.operators import cohorts
from cohortspark.operators import composition as comp
from cohortspark.operators import summaries
from cohortspark.plans import baseline as base
from cohortspark.plans import comparison as cmp
from cohortspark.plans.store import merge_sheet_into_store, run_full_refresh
from cohortspark.session import output_path
from cohortspark.sources import StudyTables, keep_rows, read_sheet, read_table, write_csv

STUDY_OUTPUTS: tuple[str, ...] = (
    "part2_cell_frequencies",
    "part3_analysis_cohort",
    "part3_population_statistics",
    "part3_response_box_statistics",
    "part3_response_box_outliers",
    "part4_baseline_subset",
    "part4_samples_by_project",
    "part4_subjects_by_response",
    "part4_subjects_by_gender",
    "part4_average_b_cells_male_responders",
)

# Outputs small enough to be gathered into one CSV part file.
_SUMMARY_OUTPUTS = frozenset(
    {
        "part3_population_statistics",
        "part3_response_box_statistics",
        "part4_samples_by_project",
        "part4_subjects_by_response",
        "part4_subjects_by_gender",
        "part4_average_b_cells_male_responders",
    }
)


class LoadFailed(RuntimeError):
    """The sheet load found violations, so the study run stopped."""


def study_frames(frequencies: DataFrame) -> dict[str, DataFrame]:
    """Every study output as a lazy DataFrame, all fed from one composition table."""
    cohort = cohorts.analysis_cohort(frequencies)
    statistics = cmp.comparison_of(cohort).orderBy(F.col("fdr_adjusted_p_value").asc_nulls_last(), "population")
    box = cmp.box_statistics_of(cohort)
    baseline = cohorts.baseline_subset(frequencies)
    return {
        "part2_cell_frequencies": frequencies,
        "part3_analysis_cohort": cohort,
        "part3_population_statistics": statistics,
        "part3_response_box_statistics": box,
        "part3_response_box_outliers": cmp.outliers_of(cohort, box),
        "part4_baseline_subset": baseline,
        "part4_samples_by_project": base.samples_by_project(baseline),
        "part4_subjects_by_response": base.subjects_by_response(baseline),
        "part4_subjects_by_gender": base.subjects_by_gender(baseline),
        "part4_average_b_cells_male_responders": summaries.male_responder_mean(baseline),
    }


def run_study(spark: SparkSession, tables: StudyTables, out_dir: str) -> dict[str, int]:
    """Write every output under ``out_dir``; returns the row count of each."""
    frequencies = keep_rows(comp.cell_frequencies(tables))
    return {
        name: write_csv(frame, posixpath.join(out_dir, name), single_file=name in _SUMMARY_OUTPUTS)
        for name, frame in study_frames(frequencies).items()
    }


def study_outputs(spark: SparkSession, tables_dir: str, sheet_dir: str | None = None) -> DataFrame:
    """Run the study on the stored tables of ``tables_dir``; returns ``output, rows``.

    When ``sheet_dir`` names a folder with a new ``sample_sheet`` table, it is
    loaded into a fresh store first and the run stops if the load fails.
    """
    out_dir = output_path(spark, "study")
    if sheet_dir is not None:
        store_dir = output_path(spark, "study_store")
        report = run_full_refresh(
            spark, read_sheet(spark, sheet_dir), read_table(spark, tables_dir, "cell_populations"), store_dir
        )
        if report["samples_loaded"] == 0 and report["lines_read"] > 0:
            raise LoadFailed(f"sheet load found violations: {report}")
        tables = StudyTables.read(spark, store_dir)
    else:
        tables = StudyTables.read(spark, tables_dir)
    counts = run_study(spark, tables, out_dir)
    return spark.createDataFrame([(name, counts[name]) for name in STUDY_OUTPUTS], "output string, rows bigint")


def study_after_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The responder comparison on the stored tables and after merging the uploaded sheets, marked by ``stage``."""
    store_dir = output_path(spark, "study_merge")
    merge_sheet_into_store(spark, tables_dir, store_dir)
    before, after = (cmp.population_comparison(StudyTables.read(spark, folder)) for folder in (tables_dir, store_dir))
    return before.select(F.lit("before").alias("stage"), "*").unionByName(after.select(F.lit("after").alias("stage"), "*"))
