"""Strict parsing of numbers delivered as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space allowed at both ends of a value.
ASCII_SPACE = r" \t\n\x0b\x0c\r"
# Optional sign, digits with at most one decimal point (at least one digit) and an
# optional exponent, with edge spaces allowed. Thousands separators, percent signs,
# decimal commas, suffixes, hexadecimal and underscores do not match.
NUMBER_PATTERN = rf"^[{ASCII_SPACE}]*+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?[{ASCII_SPACE}]*+\z"


def parse_number(c: str | Column) -> Column:
    """The value as a double, or null unless it is a finite decimal number.

    The cast ignores edge spaces itself, so the text is matched once and never copied.
    """
    c = F.col(c) if isinstance(c, str) else c
    v = c.try_cast("double")
    return F.when(c.rlike(NUMBER_PATTERN) & (F.abs(v) != F.lit(float("inf"))), v)


def is_valid_number(c: str | Column) -> Column:
    """True when :func:`parse_number` gives a value."""
    return parse_number(c).isNotNull()


def round_to_tenth(x: Column) -> Column:
    """A double rounded to one decimal by its exact binary value (2.45 is above a tie), ties to even."""
    whole = F.floor(x)
    one = 1 << 59  # ten times the scaled fraction still fits a long, and every value near a tie is exact
    scaled = ((x - whole) * F.lit(float(one))).cast("long") * 10
    tenths, rest = F.shiftright(scaled, 59), scaled.bitwiseAND(F.lit(one - 1))
    up = (rest > one // 2) | ((rest == one // 2) & (tenths % 2 == 1))
    return (whole * 10 + tenths + up.cast("long")) / F.lit(10.0)
