"""Comparisons with one value per subject, a chosen cohort, and the response model, on small made-up rows."""

from __future__ import annotations

from dataclasses import replace
from fractions import Fraction

from pyspark.sql import Observation
from pyspark.sql import functions as F

from cohortspark.config import CohortSpec
from cohortspark.operators.composition import cell_frequencies
from cohortspark.plans import baseline, chosen, prediction, subjects
from cohortspark.sources import StudyTables

COHORT = "subject_id string, time_from_treatment_start long, population string, response_group string, percentage double"
# A and C have equal means from different samples; D has samples in both arms; E has no percentage.
ROWS = [
    ("A", 0, "b_cell", "Responder", 0.1),
    ("A", 7, "b_cell", "Responder", 0.2),
    ("A", 7, "b_cell", "Responder", 0.3),
    ("B", 0, "b_cell", "Responder", 5.0),
    ("B", 7, "b_cell", "Responder", 4.0),
    ("C", 0, "b_cell", "Non-responder", 0.2),
    ("C", 7, "b_cell", "Non-responder", 0.2),
    ("D", 0, "b_cell", "Responder", 9.0),
    ("D", 7, "b_cell", "Non-responder", 9.0),
    ("E", 0, "b_cell", "Non-responder", None),
]


def test_each_subject_counts_once(spark):
    result = {r["population"]: r for r in subjects.statistics_by_subject(spark.createDataFrame(ROWS, COHORT)).collect()}
    assert len(result) == 5 and result["monocyte"]["responder_n"] == 0 and result["monocyte"]["p_value"] is None
    row = result["b_cell"]
    assert (row["responder_n"], row["non_responder_n"], row["mann_whitney_u"]) == (2, 1, 1.5)
    assert row["responder_median_pct"] == 2.35 and row["non_responder_median_pct"] == 0.2


def test_changes_are_later_means_less_the_baseline_mean(spark):
    changes = subjects.changes_from_baseline(spark.createDataFrame(ROWS, COHORT)).collect()
    assert sorted((r["response_group"], r["percentage"]) for r in changes) == [
        ("Non-responder", 0.0),
        ("Responder", -1.0),
        ("Responder", 0.15),
    ]


def test_subject_statistics_on_given_tables(spark, sf0001):
    cohort = baseline.analysis_cohort_rows(StudyTables.read(spark, sf0001)).toPandas()
    arms, values = {}, {}
    for row in cohort.itertuples():
        arms.setdefault(row.subject_id, set()).add(row.response_group)
        if row.percentage == row.percentage:
            values.setdefault((row.population, row.subject_id), []).append(Fraction(round(row.percentage * 10**4)))
    for result in subjects.population_statistics_by_subject(spark, sf0001).collect():
        means = {arm: [] for arm in ("Responder", "Non-responder")}
        for (population, subject), found in values.items():
            if population == result["population"] and len(arms[subject]) == 1:
                means[next(iter(arms[subject]))].append(sum(found) / len(found))
        first, second = means.values()
        assert (result["responder_n"], result["non_responder_n"]) == (len(first), len(second))
        if first and second:
            assert result["mann_whitney_u"] == sum((a > b) + (a == b) / 2 for a in first for b in second)


def test_chosen_cohort_follows_its_parameters(spark, sf0001):
    tables = StudyTables.read(spark, sf0001)
    found = chosen.chosen_cohort_study(spark, sf0001, "MELANOMA", "Velotinib", "pbmc").toPandas().set_index(["output", "item", "measure"])["value"]
    rows = cell_frequencies(tables).where("lower(indication) = 'melanoma' AND lower(treatment) = 'velotinib' AND upper(sample_type) = 'PBMC'")
    arm = rows.where("response = 'yes' AND population = 'b_cell' AND percentage IS NOT NULL").count()
    assert found["population_statistics", "b_cell", "responder_n"] == arm
    start = rows.where("time_from_treatment_start = 0 AND population = 'b_cell' AND project IS NOT NULL")
    projects = {r["project"]: r["n"] for r in start.groupBy("project").agg(F.countDistinct("sample").alias("n")).collect()}
    assert found["baseline_samples_by_project"].droplevel("measure").to_dict() == projects
    empty = chosen.cohort_study(spark, tables, CohortSpec("none", "such", "here"), spark.conf.get("spark.cohortspark.outputDir") + "/empty")
    assert empty.count() == 41


def test_prediction_with_blank_and_missing_treatments(spark, sf0001):
    tables = StudyTables.read(spark, sf0001)
    number = F.pmod(F.xxhash64("sample_id"), F.lit(4))
    treatment = F.when(number == 0, "").when(number != 1, F.col("treatment"))
    examples = prediction.baseline_examples(replace(tables, samples=tables.samples.withColumn("treatment", treatment)))
    assert prediction.score_held_out(examples).count() == examples.where("held_out").count() > 0


def observe_a_query(spark):
    seen = Observation()
    spark.range(3).observe(seen, F.count("*").alias("rows")).collect()
    assert seen.get == {"rows": 3}


def test_prediction_in_a_session_with_observed_queries(spark, sf0001):
    observe_a_query(spark)
    found = prediction.response_prediction(spark, sf0001).collect()
    assert found and all(0 < r.probability_yes < 1 and (r.predicted_response == "yes") == (r.probability_yes > 0.5) for r in found)


def test_model_learns_from_the_discovery_cohort_alone(spark):
    observe_a_query(spark)
    # Made-up trials: responders have more b cells; the validation cohort is reversed, so that leaking rows would show.
    schema = "subject_id string, cohort string, response string, b_cell long, cd8_t_cell long, cd4_t_cell long, nk_cell long, monocyte long"
    rows = [(f"d{i}", "discovery", "yes" if i % 2 else "no", 60 if i % 2 else 20, 10, 10, 10, 10 + i % 3) for i in range(40)]
    rows += [(f"v{i}", "validation", "no" if i % 2 else "yes", 60 if i % 2 else 20, 10, 10, 10, 10) for i in range(20)]
    rows += [("x", "validation", None, 1, 1, 1, 1, 1), ("y", "discovery", "yes", 0, 0, 0, 0, 0), ("z", "discovery", "Yes", 1, 1, 1, 1, 1)]
    trials = spark.createDataFrame(rows, schema)
    assert tuple(prediction.outcome_metrics(trials).first()) == (40, 0.5, 20, 0.5, 0.0, 0.0)
    assert tuple(prediction.outcome_metrics(trials.where("cohort = 'validation'")).first()) == (0, None, 20, 0.5, None, None)
    assert tuple(prediction.outcome_metrics(trials.where("cohort = 'discovery'")).first()) == (40, 0.5, 0, None, None, None)
