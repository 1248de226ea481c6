"""How far the responder comparison can be trusted: site differences, comparable arms, size of the effect."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.config import BASELINE_TIME, DECLARED_POPULATIONS, RESPONDER
from cohortspark.operators import mannwhitney as mw
from cohortspark.operators import summaries
from cohortspark.operators.balance import standardized_differences
from cohortspark.operators.effects import shift_estimates
from cohortspark.operators.logistic import fit_logistic
from cohortspark.operators.strata import stratified_statistics
from cohortspark.plans.baseline import ANALYSIS_COHORT_SQL, analysis_cohort_rows
from cohortspark.session import materialize
from cohortspark.sources import StudyTables

# Characteristics of the analysis cohort's subjects by arm, as DuckDB SQL.
ARM_BALANCE_SQL = f"""
WITH s AS (
  SELECT subject_id, min(response_group) = 'Responder' AS yes
  FROM ({ANALYSIS_COHORT_SQL}) GROUP BY subject_id HAVING min(response_group) = max(response_group)),
v AS (SELECT yes, age, upper(gender) AS gender, project FROM s JOIN subjects USING (subject_id)),
l AS (SELECT yes, 'gender' AS characteristic, gender AS level FROM v WHERE gender IS NOT NULL
      UNION ALL SELECT yes, 'project', project FROM v WHERE project IS NOT NULL),
n AS (SELECT characteristic, count(*) FILTER (yes) AS n1, count(*) FILTER (NOT yes) AS n2
      FROM l GROUP BY characteristic),
p AS (SELECT characteristic, level, n1, n2,
             count(*) FILTER (yes) / nullif(n1, 0) AS p1, count(*) FILTER (NOT yes) / nullif(n2, 0) AS p2
      FROM l JOIN n USING (characteristic) GROUP BY characteristic, level, n1, n2)
SELECT 'age' AS characteristic, 'mean' AS level, count(age) FILTER (yes) AS responder_n,
       count(age) FILTER (NOT yes) AS non_responder_n, avg(age) FILTER (yes) AS responder_value,
       avg(age) FILTER (NOT yes) AS non_responder_value,
       (avg(age) FILTER (yes) - avg(age) FILTER (NOT yes))
         / nullif(sqrt((var_samp(age) FILTER (yes) + var_samp(age) FILTER (NOT yes)) / 2), 0) AS standardized_difference
FROM v
UNION ALL
SELECT characteristic, level, n1, n2, p1, p2, (p1 - p2) / nullif(sqrt((p1 * (1 - p1) + p2 * (1 - p2)) / 2), 0) FROM p
"""


def site_adjusted_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Responders against non-responders per declared population, each compared within its own project.

    Unlike ``population_statistics``, a project that measures higher than others
    and has more responders doesn't make the arms differ.
    """
    arms = summaries.arm_values(analysis_cohort_rows(StudyTables.read(spark, tables_dir)), ["project"])
    # 4-decimal percentages: at most 1,000,001 distinct values per test, ranked in one window.
    within = mw.mann_whitney_u(arms, ["project", "population"], bucket_scale=None)
    joined = mw.report_frame(spark.range(1).select()).join(stratified_statistics(within, ["population"]), "population", "left")
    return mw.benjamini_hochberg(joined, []).select(
        "population",
        F.coalesce("strata", F.lit(0)).cast("bigint").alias("projects"),
        F.coalesce("n1", F.lit(0)).cast("bigint").alias("responder_n"),
        F.coalesce("n2", F.lit(0)).cast("bigint").alias("non_responder_n"),
        "z",
        "p_value",
        "fdr_adjusted_p_value",
    )


def arm_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Age, gender and project mix of the cohort's responders and non-responders.

    Subjects whose samples are in both arms are left out.
    """
    tables = StudyTables.read(spark, tables_dir)
    arms = analysis_cohort_rows(tables).groupBy("subject_id").agg(
        F.min("response_group").alias("response_group"), F.max("response_group").alias("_other")
    )
    one_arm = arms.filter(F.col("response_group") == F.col("_other")).drop("_other")
    known = one_arm.join(tables.subjects, "subject_id").withColumn("gender", F.upper("gender"))
    return standardized_differences(known, "age", ["gender", "project"])


def response_effect_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typical difference between a responder's and a non-responder's share, with 95% limits.

    ``superiority`` is the chance that a responder's value is the higher one.
    """
    cohort = analysis_cohort_rows(StudyTables.read(spark, tables_dir)).filter(F.col("population").isin(list(DECLARED_POPULATIONS)))
    histogram = mw.cohort_histogram(cohort, ["population"])
    u = mw.u_from_histogram(histogram, ["population"], bucket_scale=None)
    frame = mw.report_frame(spark.range(1).select())
    joined = frame.join(u, "population", "left").join(shift_estimates(histogram), "population", "left")
    return joined.select(
        "population",
        F.coalesce("n1", F.lit(0)).cast("bigint").alias("responder_n"),
        F.coalesce("n2", F.lit(0)).cast("bigint").alias("non_responder_n"),
        "shift_pct",
        "shift_low_pct",
        "shift_high_pct",
        (F.col("u") / F.col("n1") / F.col("n2")).alias("superiority"),
    )


# Standard normal quantile of 97.5%, for 95% limits.
LIMIT = 1.959964


def response_odds(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """Odds ratio of response per percentage point of each declared population, given age and gender.

    ``rows`` holds ``population, yes, percentage, age, male`` without NULL. Where the
    likelihood has no single finite maximum, all but the sizes are NULL.
    """
    rows = materialize(rows)
    estimates = []
    for population, (b, error) in fit_logistic(rows, "population", "yes", ["percentage", "age", "male"]).items():
        odds = [math.exp(b + shift * error) if b + shift * error < 700 else math.inf for shift in (0, -LIMIT, LIMIT)]
        estimates.append((population, *odds, math.erfc(abs(b / error) / math.sqrt(2))))
    found = spark.createDataFrame(
        estimates, "population string, odds_ratio double, odds_ratio_low double, odds_ratio_high double, p_value double"
    )
    sizes = rows.groupBy("population").agg(F.sum("yes").alias("n1"), F.sum(1 - F.col("yes")).alias("n2"))
    frame = mw.report_frame(spark.range(1).select())
    joined = frame.join(sizes, "population", "left").join(F.broadcast(found), "population", "left")  # five rows at most
    return mw.benjamini_hochberg(joined, []).select(
        "population",
        F.coalesce("n1", F.lit(0)).cast("bigint").alias("responder_n"),
        F.coalesce("n2", F.lit(0)).cast("bigint").alias("non_responder_n"),
        "odds_ratio",
        "odds_ratio_low",
        "odds_ratio_high",
        "p_value",
        "fdr_adjusted_p_value",
    )


def adjusted_response_odds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the odds of response change with each population's share at baseline, once age and gender are allowed for."""
    tables = StudyTables.read(spark, tables_dir)
    arms = summaries.arm_values(
        analysis_cohort_rows(tables).filter(F.col("time_from_treatment_start") == BASELINE_TIME), ["subject_id", "gender"]
    )
    ages = tables.subjects.select("subject_id", "age").dropna()
    known = arms.filter(F.upper("gender").isin("M", "F")).join(ages, "subject_id")
    return response_odds(
        spark,
        known.select(
            "population",
            (F.col("response_group") == RESPONDER).cast("int").alias("yes"),
            "percentage",
            "age",
            (F.upper("gender") == "M").cast("int").alias("male"),
        ),
    )
