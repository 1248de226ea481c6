"""Column expressions that type raw sheet text.

Sheet fields arrive as untrimmed text. An integer field is read the way a
person typing numbers into a spreadsheet means them: surrounding white space
(spaces, tabs, line breaks) is ignored, a blank field is missing, and a value
is an optional sign followed by ASCII digits, with single underscores allowed
between digits (``1_234``). Anything else, such as ``12.0`` or ``NA``, is bad.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space stripped from both ends: space, tab, line feed, vertical tab, form feed, carriage return.
WHITESPACE = " \t\n\x0b\f\r"
# An optional sign, then digit groups joined by single underscores.
_INTEGER_TEXT = r"^[+-]?[0-9]+(_[0-9]+)*$"


def strip_whitespace(text: Column) -> Column:
    """Remove leading and trailing white space, keeping NULL as NULL."""
    return F.btrim(text, F.lit(WHITESPACE))


def is_blank(text: Column) -> Column:
    """True when the field is NULL or holds only white space."""
    return text.isNull() | (strip_whitespace(text) == F.lit(""))


def parse_integer(text: Column) -> Column:
    """The field's integer value; NULL when blank, NULL, malformed or out of the 64-bit range."""
    stripped = strip_whitespace(text)
    digits = F.translate(stripped, "_", "")
    return F.when(stripped.rlike(_INTEGER_TEXT), digits.try_cast("bigint"))


def is_bad_integer(text: Column) -> Column:
    """True when the field holds text that is not an integer (blank and NULL are not bad)."""
    return F.coalesce(~is_blank(text) & parse_integer(text).isNull(), F.lit(False))
