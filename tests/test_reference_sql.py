"""Every query that has reference SQL returns the same rows as DuckDB does on the same tables."""

from __future__ import annotations

import pytest

from cohortspark.plans import baseline, comparison, composition, evidence, exploration, ingest, store
from tests.conftest import assert_same_rows

# Query name, job module and the key its rows are unique on.
CASES = [
    ("cell_frequencies", composition, ["sample", "population"]),
    ("cell_frequencies_unrounded", composition, ["sample", "population"]),
    ("denormalized_counts", composition, ["sample", "population"]),
    ("named_counts", composition, ["sample", "population"]),
    ("sample_totals", composition, ["sample"]),
    ("sample_frequency_table", composition, ["sample", "population"]),
    ("frequency_preview", composition, None),
    ("zero_total_samples", composition, ["sample"]),
    ("samples_missing_populations", composition, ["sample_id", "population"]),
    ("frequency_summary_by_project", composition, ["project", "population"]),
    ("analysis_cohort", baseline, ["sample", "population"]),
    ("baseline_subset", baseline, ["sample", "population"]),
    ("baseline_b_cell_counts", baseline, ["sample"]),
    ("baseline_samples_by_project", baseline, None),
    ("baseline_subjects_by_response", baseline, None),
    ("baseline_subjects_by_gender", baseline, None),
    ("male_responder_b_cell_mean", baseline, None),
    ("baseline_subset_size", baseline, ["metric"]),
    ("arm_sample_counts", baseline, ["population", "response_group"]),
    ("baseline_mean_counts", baseline, ["population", "gender_group", "response_group"]),
    ("facet_values", exploration, ["facet", "value"]),
    ("facet_filtered_frequencies", exploration, ["sample", "population"]),
    ("cohort_metrics", exploration, None),
    ("frequency_summary", exploration, ["population", "response"]),
    ("mean_frequency_pivot", exploration, ["population", "response"]),
    ("sample_detail_table", exploration, None),
    ("dashboard_cube", exploration, ["indication", "treatment", "sample_type", "response", "population"]),
    ("arm_medians", comparison, ["population"]),
    ("mann_whitney_u", comparison, ["population"]),
    ("arm_balance", evidence, ["characteristic", "level"]),
    ("distinct_sheet_lines", ingest, ["sheet_file", "sheet_line"]),
    ("parse_sheet_lines", ingest, ["sheet_file", "sheet_line"]),
    ("subjects_first_wins", ingest, ["subject_id"]),
    ("samples_extract", ingest, ["sheet_file", "sheet_line"]),
    ("sheet_long_counts", ingest, ["sheet_file", "sheet_line", "population_id"]),
    ("sheet_duplicate_samples", ingest, ["sample"]),
    ("conflicting_subject_lines", ingest, ["subject", "attribute"]),
    ("late_sample_lines", ingest, ["sheet_file", "sheet_line"]),
    ("sheet_file_summary", ingest, ["sheet_file"]),
    ("sample_history", ingest, ["sample", "version"]),
    ("store_integrity_report", store, ["check"]),
]

ORDERED = {"frequency_preview", "baseline_samples_by_project", "baseline_subjects_by_response",
           "baseline_subjects_by_gender", "sample_detail_table"}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize(("name", "module", "keys"), CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, request, folder, name, module, keys):
    tables_dir = request.getfixturevalue(folder)
    duck = request.getfixturevalue(f"duck_{folder}")
    got = getattr(module, name)(spark, tables_dir).toPandas()
    expected = duck.sql(getattr(module, f"{name.upper()}_SQL")).df()
    assert_same_rows(got, expected, ordered=name in ORDERED, keys=keys)
