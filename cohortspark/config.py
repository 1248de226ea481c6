"""Study constants and the default cohort definition.

The engine's functions take column names and cohort values as parameters; the
values here are the defaults of the immune-cell response study that the
engine was built for.
"""

from __future__ import annotations

from dataclasses import dataclass

# Core cell populations of the study, in declared order. Their position in this
# list is their population id (1-based) in a freshly loaded store, and their
# order is the display order of every per-population result.
DECLARED_POPULATIONS: tuple[str, ...] = (
    "b_cell",
    "cd8_t_cell",
    "cd4_t_cell",
    "nk_cell",
    "monocyte",
)

# Response arms, in display order, and the raw response values they come from.
RESPONDER = "Responder"
NON_RESPONDER = "Non-responder"
RESPONSE_ARMS: dict[str, str] = {"yes": RESPONDER, "no": NON_RESPONDER}

# Significance level for both the raw and the FDR-adjusted p-values.
ALPHA = 0.05

# Fields of an uploaded sample sheet, in sheet order.
SHEET_TEXT_FIELDS: tuple[str, ...] = (
    "project",
    "subject",
    "condition",
    "sex",
    "treatment",
    "response",
    "sample",
    "sample_type",
)
SHEET_FIELDS: tuple[str, ...] = (
    "project",
    "subject",
    "condition",
    "age",
    "sex",
    "treatment",
    "response",
    "sample",
    "sample_type",
    "time_from_treatment_start",
    *DECLARED_POPULATIONS,
)
SHEET_INTEGER_FIELDS: tuple[str, ...] = ("age", "time_from_treatment_start", *DECLARED_POPULATIONS)
# Text fields a line must carry to be loaded; blank text still counts as present.
SHEET_REQUIRED_TEXT: tuple[str, ...] = (
    "project",
    "subject",
    "condition",
    "treatment",
    "sample",
    "sample_type",
)
# Integer fields a line must carry to be loaded.
SHEET_REQUIRED_INTEGERS: tuple[str, ...] = ("time_from_treatment_start", *DECLARED_POPULATIONS)
SHEET_KEY: tuple[str, str] = ("sheet_file", "sheet_line")

# Load rules, in reporting order.
RULES: tuple[str, ...] = ("bad_integer", "missing_required", "negative_count", "duplicate_sample")


@dataclass(frozen=True)
class CohortSpec:
    """A cohort by indication, treatment and sample type.

    Indication and treatment match after lower-casing, sample type after
    upper-casing, with full Unicode case mapping and no trimming, so
    ``'Melanoma'`` matches but ``'melanoma '`` does not.
    """

    indication: str = "melanoma"
    treatment: str = "miraclib"
    sample_type: str = "PBMC"


STUDY_COHORT = CohortSpec()
BASELINE_TIME = 0
BASELINE_POPULATION = "b_cell"
MALE_RESPONDER_SUBSET_LABEL = "melanoma male responders, PBMC, miraclib, baseline"
