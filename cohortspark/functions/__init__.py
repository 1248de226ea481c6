"""Column expressions shared by the operators."""

from cohortspark.functions.numeric import clip_upper, exact_mean, percentage_of, round_half_even
from cohortspark.functions.parsing import is_bad_integer, is_blank, parse_integer, strip_whitespace
from cohortspark.functions.text import lower_equals, upper_equals

__all__ = [
    "clip_upper",
    "exact_mean",
    "is_bad_integer",
    "is_blank",
    "lower_equals",
    "parse_integer",
    "percentage_of",
    "round_half_even",
    "strip_whitespace",
    "upper_equals",
]
