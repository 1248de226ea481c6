"""Case-insensitive matching helpers.

Cohort attributes are matched the way the study's analysts match them: fold the
stored value with full Unicode case mapping, without trimming, and compare it
exactly with the wanted value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def lower_equals(column: Column, value: str) -> Column:
    return F.lower(column) == F.lower(F.lit(value))


def upper_equals(column: Column, value: str) -> Column:
    return F.upper(column) == F.upper(F.lit(value))
