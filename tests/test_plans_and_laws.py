"""Plan shape (pushdown, no Python on detail rows) and laws of the composition table."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F

from cohortspark.operators import cohorts
from cohortspark.operators import composition as comp
from cohortspark.plans import baseline, comparison, prediction
from cohortspark.sources import StudyTables


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_percentages_sum_to_100(spark, sf001):
    frequencies = comp.cell_frequencies(StudyTables.read(spark, sf001))
    sums = frequencies.filter(F.col("total_count") > 0).groupBy("sample").agg(
        F.sum("percentage").alias("s"), F.count(F.lit(1)).alias("k")
    )
    worst = sums.select(F.max(F.abs(F.col("s") - 100) / F.col("k")).alias("w")).first()["w"]
    assert worst <= 0.0001 + 1e-12
    zero = frequencies.filter(F.col("total_count") == 0)
    assert zero.filter(F.col("percentage").isNotNull()).count() == 0


def test_rounding_is_half_even_on_scaled_values(spark):
    # 100 * k / 80000 for every k: NumPy's scale-rint-unscale rounding is the definition.
    frame = spark.range(0, 80001).select((F.lit(100) * F.col("id") / F.lit(80000)).alias("x"))
    got = frame.select(comp.round_half_even(F.col("x"), 4).alias("r")).toPandas()["r"]
    import numpy as np

    expected = np.round(100 * np.arange(0, 80001) / 80000, 4)
    assert (got.to_numpy() == expected).all()


def test_results_do_not_depend_on_partitioning(spark, sf001):
    results = []
    for partitions in ("3", "17"):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        results.append(comparison.population_comparison(StudyTables.read(spark, sf001)).toPandas())
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    a, b = (r.sort_values("population").reset_index(drop=True) for r in results)
    pd.testing.assert_frame_equal(a, b)


def test_cohort_filter_reaches_the_sample_scan(spark, sf001):
    rows = baseline.analysis_cohort_rows(StudyTables.read(spark, sf001))
    text = plan_text(rows)
    assert "PushedFilters: [In(response" in text or "In(response, [no,yes])" in text
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_no_python_on_detail_rows(spark, sf001):
    table = comparison.population_comparison(StudyTables.read(spark, sf001))
    text = plan_text(table)
    # The p-value is computed by Python on the one-row-per-test summary only.
    assert text.count("ArrowEvalPython") <= 1 and "BatchEvalPython" not in text


def test_scan_reads_only_needed_columns(spark, sf001):
    rows = comp.named_counts(*[StudyTables.read(spark, sf001).cell_counts, StudyTables.read(spark, sf001).cell_populations])
    assert "ReadSchema: struct<sample_id:string,population_id:bigint,cell_count:bigint>" in plan_text(rows)


def test_facet_selection(spark, sf001):
    tables = StudyTables.read(spark, sf001)
    none = comp.cell_frequencies(tables, sample_filter=cohorts.facet_condition({"treatment": []}), decimals=None)
    assert none.count() == 0
    some = comp.cell_frequencies(tables, sample_filter=cohorts.facet_condition({"response": ["yes"]}), decimals=None)
    assert some.count() > 0 and {r["response"] for r in some.select("response").distinct().collect()} == {"yes"}


def test_prediction_learns_a_planted_signal(spark):
    # Made-up baseline samples: responders carry a larger b_cell share.
    import random

    rng = random.Random(3)
    subjects, samples, counts = [], [], []
    for i in range(400):
        responder = i % 2 == 0
        subjects.append((f"SBJ{i:09d}", "PRJ0001", "melanoma", 50, "F"))
        samples.append((f"SMP{i:09d}", f"SBJ{i:09d}", "PBMC", "miraclib", "yes" if responder else "no", 0))
        b = rng.randint(300, 500) if responder else rng.randint(50, 250)
        for pid, value in enumerate([b, 300, 300, 200, 200], start=1):
            counts.append((f"SMP{i:09d}", pid, value))
    lookup = [(1, "b_cell"), (2, "cd8_t_cell"), (3, "cd4_t_cell"), (4, "nk_cell"), (5, "monocyte")]
    tables = StudyTables(
        subjects=spark.createDataFrame(subjects, "subject_id string, project string, indication string, age bigint, gender string"),
        samples=spark.createDataFrame(
            samples,
            "sample_id string, subject_id string, sample_type string, treatment string, response string, time_from_treatment_start bigint",
        ),
        cell_counts=spark.createDataFrame(counts, "sample_id string, population_id bigint, cell_count bigint"),
        cell_populations=spark.createDataFrame(lookup, "population_id bigint, population_name string"),
    )
    scored = prediction.score_held_out(prediction.baseline_examples(tables)).toPandas()
    assert len(scored) > 40
    accuracy = ((scored["predicted_response"] == "yes") == (scored["label"] == 1.0)).mean()
    assert accuracy > 0.9


def test_population_lookup_ids_follow_declared_order(spark):
    rows = comp.population_lookup(spark).orderBy("population_id").collect()
    assert [(r["population_id"], r["population_name"]) for r in rows] == [
        (1, "b_cell"),
        (2, "cd8_t_cell"),
        (3, "cd4_t_cell"),
        (4, "nk_cell"),
        (5, "monocyte"),
    ]


def test_arm_sample_matrix_matches_long_counts(spark, sf001):
    wide = {r["population"]: (r["responder_samples"], r["non_responder_samples"]) for r in baseline.arm_sample_matrix(spark, sf001).collect()}
    long = {(r["population"], r["response_group"]): r["samples"] for r in baseline.arm_sample_counts(spark, sf001).collect()}
    for population, (responders, non_responders) in wide.items():
        assert responders == long.get((population, "Responder"))
        assert non_responders == long.get((population, "Non-responder"))


def test_statistics_never_buffer_a_group(spark, sf001):
    # Exact medians come from ranked histograms, not from percentile's per-group value buffer.
    text = plan_text(comparison.population_comparison(StudyTables.read(spark, sf001)))
    assert "percentile(" not in text and "collect_list" not in text


def test_sheet_dedup_is_a_hash_aggregate(spark, sf001):
    from cohortspark.operators import sheet as sh
    from cohortspark.sources import read_sheet

    text = plan_text(sh.distinct_lines(read_sheet(spark, sf001)))
    assert "HashAggregate" in text and "SortAggregate" not in text
    assert "comment" not in text.split("ReadSchema")[1].split("\n")[0]
