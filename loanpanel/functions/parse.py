"""Parsing delivered text into typed values.

A text parses only when it has the declared shape; the shape test runs before
the cast so that every engine agrees (Spark's own casts accept ``1e5`` or
``NaN`` and reject ``12.6`` as an int).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shapes of parseable text: integers, plain decimals and yyyyMM months. They end
# with \z, as $ would also match before a final line separator.
INT_PATTERN = r"^-?[0-9]+\z"
FLOAT_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"
MONTH_PATTERN = r"^[0-9]{4}(0[1-9]|1[0-2])\z"


def parse_int(text: Column) -> Column:
    """32-bit integer, or null when the text is not an integer or overflows."""
    return F.when(text.rlike(INT_PATTERN), text.try_cast("int"))


def parse_float(text: Column) -> Column:
    """Decimal text rounded once to a 32-bit float, or null."""
    return F.when(text.rlike(FLOAT_PATTERN), text.try_cast("float"))


def parse_month(text: Column) -> Column:
    """First day of a ``yyyyMM`` month, or null."""
    return F.when(
        text.rlike(MONTH_PATTERN),
        F.make_date(F.substring(text, 1, 4).cast("int"), F.substring(text, 5, 2).cast("int"), F.lit(1)),
    )


def parse_kind(kind: str, text: Column) -> Column:
    if kind == "int":
        return parse_int(text)
    if kind == "float":
        return parse_float(text)
    if kind == "month":
        return parse_month(text)
    return text
