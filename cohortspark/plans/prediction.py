"""Response prediction from baseline cell composition.

Each baseline sample with a ``yes`` or ``no`` response (case and surrounding
spaces ignored) becomes one example: the 4-decimal percentages of the declared
populations (0 for a population without a count) and a one-hot code of the
lower-cased treatment. Subjects, not samples, are split into training and
held-out folds by a hash of the subject id, so no subject is in both. A
logistic regression is trained with Spark ML on the training fold and scores
the held-out fold.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.config import BASELINE_TIME, DECLARED_POPULATIONS, NON_RESPONDER, RESPONDER
from cohortspark.operators import composition as comp
from cohortspark.operators.mannwhitney import mann_whitney_u
from cohortspark.session import materialize
from cohortspark.sources import StudyTables, read_table

HELD_OUT_FOLDS = 5
SPLIT_SEED = 17


def baseline_examples(tables: StudyTables) -> DataFrame:
    """One row per baseline sample with a yes/no response: features and ``label``.

    Treatments have a prefix, as Spark ML names features after them and refuses an empty name.
    """
    answer = F.lower(F.trim(F.col("response")))
    at_baseline = (F.col("time_from_treatment_start") == F.lit(BASELINE_TIME)) & answer.isin("yes", "no")
    rows = comp.cell_frequencies(tables, sample_filter=at_baseline)
    wide = (
        rows.filter(F.col("percentage").isNotNull())
        .groupBy("sample", "subject_id", "response", F.concat(F.lit("given "), F.lower("treatment")).alias("treatment"))
        .pivot("population", list(DECLARED_POPULATIONS))
        .agg(F.first("percentage"))
        .na.fill(0.0, list(DECLARED_POPULATIONS))
    )
    label = F.when(F.lower(F.trim(F.col("response"))) == F.lit("yes"), F.lit(1.0)).otherwise(F.lit(0.0))
    fold = F.pmod(F.xxhash64(F.col("subject_id"), F.lit(SPLIT_SEED)), F.lit(HELD_OUT_FOLDS))
    return wide.withColumn("label", label).withColumn("held_out", fold == F.lit(0))


def response_model() -> Pipeline:
    treatment_index = StringIndexer(inputCol="treatment", outputCol="treatment_index", handleInvalid="keep")
    treatment_code = OneHotEncoder(inputCols=["treatment_index"], outputCols=["treatment_code"], handleInvalid="keep")
    assemble = VectorAssembler(inputCols=[*DECLARED_POPULATIONS, "treatment_code"], outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01)
    return Pipeline(stages=[treatment_index, treatment_code, assemble, model])


def with_chances(fitted: PipelineModel, examples: DataFrame) -> DataFrame:
    """``examples`` with ``probability_yes``, from the coefficients of the logistic regression that ends ``fitted``.

    The regression's own ``transform`` sends its training summary to the tasks, and with it the
    session, which can't be sent once any of its queries has been observed.
    """
    *preparation, model = fitted.stages
    ready = PipelineModel(preparation).transform(examples)
    terms = F.zip_with(vector_to_array("features"), F.lit(model.coefficients.tolist()), lambda value, weight: value * weight)
    log_odds = F.aggregate(terms, F.lit(float(model.intercept)), lambda total, term: total + term)
    return ready.withColumn("probability_yes", 1 / (1 + F.exp(-log_odds)))


def score_held_out(examples: DataFrame) -> DataFrame:
    """Fit on the training fold and score the held-out fold; the examples are computed once for both."""
    examples = materialize(examples)
    fitted = response_model().fit(examples.filter(~F.col("held_out")))
    scored = with_chances(fitted, examples.filter(F.col("held_out")))
    return scored.select(
        "sample",
        "subject_id",
        "response",
        "label",
        "probability_yes",
        F.when(F.col("probability_yes") > 0.5, F.lit("yes")).otherwise(F.lit("no")).alias("predicted_response"),
    )


def response_prediction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out baseline samples with their predicted response and its probability."""
    return score_held_out(baseline_examples(StudyTables.read(spark, tables_dir)))


def outcome_examples(trials: DataFrame) -> DataFrame:
    """``cohort, label`` and each population's share of the total, of subjects with a known response and any cells."""
    total = reduce(Column.__add__, [F.col(p) for p in DECLARED_POPULATIONS])
    usable = trials.where(F.col("response").isin("yes", "no") & (total > 0))
    shares = [(F.col(p) / total).alias(p) for p in DECLARED_POPULATIONS]
    return usable.select("cohort", (F.col("response") == "yes").cast("double").alias("label"), *shares)


def outcome_metrics(trials: DataFrame) -> DataFrame:
    """One row: size and responder share of both cohorts, and the accuracy and AUC on the validation cohort.

    The model is fitted on the discovery cohort alone. The AUC is the
    Mann-Whitney U of the scores over the number of pairs, so ties count half.
    """
    examples = materialize(outcome_examples(trials))
    training, test = (examples.where(F.col("cohort") == name) for name in ("discovery", "validation"))
    sizes = [
        fold.agg(F.count("*").alias(f"{name}_subjects"), F.avg("label").alias(f"{name}_responder_share"))
        for name, fold in (("train", training), ("test", test))
    ]
    if training.isEmpty():
        nothing = F.lit(None).cast("double")
        return sizes[0].crossJoin(sizes[1]).select("*", nothing.alias("accuracy"), nothing.alias("auc"))
    assemble = VectorAssembler(inputCols=list(DECLARED_POPULATIONS), outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.001)
    predicted = with_chances(Pipeline(stages=[assemble, model]).fit(training), test)
    scored = materialize(predicted.select("label", F.col("probability_yes").alias("percentage")))
    right = (F.col("label") == 1) == (F.col("percentage") > 0.5)
    accuracy = scored.agg(F.avg(right.cast("double")).alias("accuracy"))
    arm = F.when(F.col("label") == 1, RESPONDER).otherwise(NON_RESPONDER)
    arms = scored.select(F.lit("all").alias("test"), arm.alias("response_group"), "percentage")
    auc = mann_whitney_u(arms, ["test"]).agg(F.max(F.col("u") / F.col("n1") / F.col("n2")).alias("auc"))
    return sizes[0].crossJoin(sizes[1]).crossJoin(accuracy).crossJoin(auc)


def response_prediction_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well shares of the populations predict the response in trials with known outcome."""
    return outcome_metrics(read_table(spark, tables_dir, "trial_outcomes"))
