"""The responder comparison and the baseline summaries for a cohort that the caller chooses."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.config import CohortSpec
from cohortspark.operators import summaries
from cohortspark.plans import baseline as base
from cohortspark.plans.comparison import comparison_of
from cohortspark.session import materialize, output_path
from cohortspark.sources import StudyTables, write_csv, write_summary

#: Each output's column that names its items, and the columns with its numbers.
MEASURES: dict[str, tuple[str, tuple[str, ...]]] = {
    "population_statistics": (
        "population",
        (
            "responder_n",
            "non_responder_n",
            "responder_median_pct",
            "non_responder_median_pct",
            "median_difference_pct",
            "mann_whitney_u",
            "p_value",
            "fdr_adjusted_p_value",
        ),
    ),
    "baseline_samples_by_project": ("project", ("sample_count",)),
    "baseline_subjects_by_response": ("response", ("subject_count",)),
    "baseline_subjects_by_gender": ("gender", ("subject_count",)),
    "male_responder_b_cell_mean": ("population", ("average_count",)),
}


def cohort_study(spark: SparkSession, tables: StudyTables, spec: CohortSpec, out_dir: str) -> DataFrame:
    """``output, item, measure, value`` of the cohort; each output is also a CSV folder in ``out_dir``."""
    cohort = materialize(base.analysis_cohort_rows(tables, spec))
    baseline = materialize(base.baseline_rows(tables, spec=spec))
    write_csv(cohort, f"{out_dir}/analysis_cohort")
    write_csv(baseline, f"{out_dir}/baseline_subset")
    results = {
        "population_statistics": comparison_of(cohort),
        "baseline_samples_by_project": base.samples_by_project(baseline),
        "baseline_subjects_by_response": base.subjects_by_response(baseline),
        "baseline_subjects_by_gender": base.subjects_by_gender(baseline),
        "male_responder_b_cell_mean": summaries.male_responder_mean(baseline),
    }
    parts = []
    for output, frame in results.items():
        item, measures = MEASURES[output]
        pairs = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures])
        written = write_summary(frame, f"{out_dir}/{output}")
        parts.append(written.select(F.lit(output).alias("output"), F.col(item).alias("item"), F.inline(pairs)))
    return reduce(DataFrame.unionByName, parts)


def chosen_cohort_study(
    spark: SparkSession, tables_dir: str, indication: str = "melanoma", treatment: str = "velotinib", sample_type: str = "PBMC"
) -> DataFrame:
    """The study's comparison and baseline numbers for one indication, treatment and sample type."""
    spec = CohortSpec(indication, treatment, sample_type)
    return cohort_study(spark, StudyTables.read(spark, tables_dir), spec, output_path(spark, "chosen_cohort"))
