"""Column expressions shared by the operators (all built-in Spark functions)."""

from byline.functions.dates import parse_publish_date
from byline.functions.numbers import is_valid_number, parse_number
from byline.functions.text import fold_name, null_if_token, strip_edges

__all__ = [
    "fold_name",
    "is_valid_number",
    "null_if_token",
    "parse_number",
    "parse_publish_date",
    "strip_edges",
]
