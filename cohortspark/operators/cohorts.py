"""Cohort selection on composition rows.

All cohort predicates are on sample or subject attributes, so each is offered
as a column condition that callers can push below the per-sample totals
(``cell_frequencies(tables, sample_filter=...)``), plus a filter for an
already computed composition table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortspark.config import (
    BASELINE_POPULATION,
    BASELINE_TIME,
    RESPONSE_ARMS,
    STUDY_COHORT,
    CohortSpec,
)
from cohortspark.functions import lower_equals, upper_equals

FACETS: tuple[str, ...] = ("indication", "treatment", "sample_type", "response")


def cohort_condition(spec: CohortSpec = STUDY_COHORT) -> Column:
    """Indication and treatment lower-cased, sample type upper-cased, equal to the spec."""
    return (
        lower_equals(F.col("indication"), spec.indication)
        & lower_equals(F.col("treatment"), spec.treatment)
        & upper_equals(F.col("sample_type"), spec.sample_type)
    )


def response_condition(values: Sequence[str] = tuple(RESPONSE_ARMS)) -> Column:
    """Response exactly one of ``values`` (case-sensitive, untrimmed)."""
    return F.col("response").isin(list(values))


def analysis_condition(spec: CohortSpec = STUDY_COHORT) -> Column:
    """Samples of the response analysis: the cohort with a yes or no response, any time."""
    return cohort_condition(spec) & response_condition()


def baseline_condition(spec: CohortSpec = STUDY_COHORT, time: int = BASELINE_TIME) -> Column:
    """Samples of the cohort drawn at baseline; no response filter."""
    return cohort_condition(spec) & (F.col("time_from_treatment_start") == F.lit(time))


def response_group(arms: Mapping[str, str] = RESPONSE_ARMS) -> Column:
    """Arm label for a raw response; NULL for any other response."""
    result = None
    for raw, label in arms.items():
        result = (F.when if result is None else result.when)(F.col("response") == F.lit(raw), F.lit(label))
    return result


def label_response_groups(rows: DataFrame) -> DataFrame:
    return rows.withColumn("response_group", response_group())


def analysis_cohort(frequencies: DataFrame, spec: CohortSpec = STUDY_COHORT) -> DataFrame:
    """Rows of the response analysis with their ``response_group``."""
    return label_response_groups(frequencies.filter(analysis_condition(spec)))


def baseline_subset(
    frequencies: DataFrame, spec: CohortSpec = STUDY_COHORT, population: str = BASELINE_POPULATION
) -> DataFrame:
    """Baseline rows of one population (``b_cell`` by default) within the cohort."""
    return frequencies.filter(baseline_condition(spec) & (F.col("population") == F.lit(population)))


def facet_condition(selection: Mapping[str, Sequence[str] | None] | None = None) -> Column:
    """AND over the four facets of ``column IN values``.

    A facet left out (or None) admits every non-NULL value; an empty list
    admits nothing. Values compare exactly.
    """
    selection = dict(selection or {})
    unknown = set(selection) - set(FACETS)
    if unknown:
        raise ValueError(f"unknown facets: {sorted(unknown)}")
    condition = F.lit(True)
    for facet in FACETS:
        values = selection.get(facet)
        if values is None:
            term = F.col(facet).isNotNull()
        elif len(values) == 0:
            term = F.lit(False)
        else:
            term = F.col(facet).isin(list(values))
        condition = condition & term
    return condition
