"""Text clean-up expressions: null tokens, edge white space and name folding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from byline.config import NULL_TOKENS

# Unicode White_Space code points plus the ASCII separators U+001C to U+001F,
# which Python-style stripping also treats as white space.
EDGE_SPACE_CODES = (
    list(range(0x09, 0x0E)) + list(range(0x1C, 0x21)) + [0x85, 0xA0, 0x1680]
    + list(range(0x2000, 0x200B)) + [0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
)
EDGE_SPACE_CHARS = "".join(chr(c) for c in EDGE_SPACE_CODES)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_token(c: str | Column, tokens=NULL_TOKENS) -> Column:
    """The value, or null when it equals one of the null tokens exactly."""
    c = _col(c)
    return F.when(~c.isin(list(tokens)), c)


def is_present(c: str | Column, tokens=NULL_TOKENS) -> Column:
    """True when the value is neither null nor a null token."""
    c = _col(c)
    return c.isNotNull() & ~c.isin(list(tokens))


def strip_edges(c: str | Column) -> Column:
    """Removes leading and trailing white space (Unicode aware); inner spaces stay."""
    return F.btrim(_col(c), F.lit(EDGE_SPACE_CHARS))


def fold_name(c: str | Column, tokens=NULL_TOKENS) -> Column:
    """Canonical spelling of a person handle: null tokens to null, edges stripped, lower case.

    A value made only of white space folds to the empty string, not to null.
    """
    return F.lower(strip_edges(null_if_token(c, tokens)))
