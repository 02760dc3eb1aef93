"""Tolerant parsing of publication dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from byline.functions.numbers import ASCII_SPACE

# YYYY-MM-DD, optionally followed by a space or 'T' and HH:MM:SS, optionally ending in Z, with edge
# spaces allowed. The group holds the date-time without spaces and Z.
DATE_PATTERN = (
    rf"^[{ASCII_SPACE}]*+((?!0000)[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}(?:[ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}})?)Z?[{ASCII_SPACE}]*+\z"
)


def parse_publish_date(c: str | Column) -> Column:
    """The text as a timestamp without zone, or null when it is not an existing ISO date-time.

    A trailing 'Z' is dropped without shifting the time. Impossible dates such as
    2024-02-30 or year 0000, and any other layout, give null. One pattern match checks the
    layout and takes the part to cast (empty text, and so null, without a match); the expression stays
    small, because rows are parsed next to many other columns and the JVM leaves very large generated
    methods uncompiled.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_extract(c, DATE_PATTERN, 1).try_cast("timestamp_ntz")
