"""Numeric column expressions with the rounding the study results use."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(value: Column, decimals: int) -> Column:
    """Scale by 10**decimals, round half to even, then unscale.

    This is how NumPy rounds floats. Spark's ``round`` and ``bround`` work on
    the decimal text of a double and disagree with it on values such as
    ``100 * 1 / 16000``.
    """
    scale = float(10**decimals)
    return F.rint(value * F.lit(scale)) / F.lit(scale)


def percentage_of(part: Column, whole: Column) -> Column:
    """``100 * part / whole`` in double precision; NULL when ``whole`` is 0 or NULL."""
    return F.try_divide((F.lit(100) * part).cast("double"), whole.cast("double"))


def clip_upper(value: Column, upper: float) -> Column:
    """Cap at ``upper``; NULL stays NULL."""
    return F.when(value > F.lit(upper), F.lit(upper)).otherwise(value)


def exact_mean(values: Column) -> Column:
    """Mean of integer values from their exact 64-bit sum, as one final division."""
    return F.try_divide(F.sum(values).cast("double"), F.count(values).cast("double"))
