"""Uploaded CSV files: encoding check, header validation and parsing into article rows.

Each upload is one row holding the file's bytes. Parsing stays in the JVM and inside that row:
the bytes are decoded (as ISO-8859-1 every byte decodes), one regular expression splits
the text into records and another one splits a record into fields, which are matched to
the header by name. Only then does the row become one row per record, so no shuffle is needed.
Filters on the rows can't move below that step, so a file is split once whatever is asked of its rows.
Splitting is much work for few bytes: callers with many files deal them out with :func:`spread` first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from byline.config import ARTICLE_FIELDS, DEFAULT, HEADER_NAMES, REQUIRED
from byline.functions.text import null_if_token

# One record that isn't empty: it ends at a line break outside quotes.
RECORD_PATTERN = r'((?:[^"\n]++|"[^"]*+"?+)++)'
# The first record that holds more than the carriage returns of an empty line.
HEADER_PATTERN = r"(?!\r\r?(?:\n|\z))" + RECORD_PATTERN
# One field after a leading comma: a quoted field (commas, line breaks and "" escapes
# allowed inside) or a run of characters without commas.
# Possessive repeats keep the matcher from recursing, so fields may be of any length.
FIELD_PATTERN = r',("[^"]*+(?:""[^"]*+)*+"|[^,]*)'
UTF8_BOM = bytes([0xEF, 0xBB, 0xBF])


def encoding_check(uploads: DataFrame) -> DataFrame:
    """Per upload: whether the bytes start with a UTF-8 byte-order mark and are valid UTF-8."""
    content = F.col("content")
    valid = F.is_valid_utf8(content.cast("string"))
    return uploads.select(
        "upload_id",
        (F.substring(content, 1, 3) == F.lit(UTF8_BOM)).alias("has_bom"),
        valid.alias("valid_utf8"),
        F.when(valid, F.lit("UTF-8")).otherwise(F.lit("ISO-8859-1")).alias("auto_encoding"),
    )


def spread(uploads: DataFrame) -> DataFrame:
    """The uploads dealt to all cores; a stored table of them is small and would be read by a task or two."""
    # A few parts per core even out files of different lengths.
    return uploads.repartition(4 * uploads.sparkSession.sparkContext.defaultParallelism, "upload_id")


def records(uploads: DataFrame, encoding: str = "ISO-8859-1") -> DataFrame:
    """Per upload ``header`` (canonical names; null without any record) and ``records`` (texts, header first)."""
    text = F.decode(F.col("content"), encoding)
    found = F.regexp_extract_all(text, F.lit(RECORD_PATTERN), 1)
    whole = F.filter(F.transform(found, lambda r: F.regexp_replace(r, "\r$", "")), lambda r: r != "")
    # The header is found on its own, so that checking it doesn't split the whole file.
    first = F.nullif(F.regexp_replace(F.regexp_extract(text, HEADER_PATTERN, 1), "\r$", ""), F.lit(""))
    return uploads.select("upload_id", F.transform(_fields(first), _canonical).alias("header"), whole.alias("records"))


def _fields(record: F.Column) -> F.Column:
    raw = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD_PATTERN), 1)
    return F.transform(
        raw,
        lambda f: F.when(
            f.startswith('"') & f.endswith('"') & (F.length(f) >= 2),
            F.replace(F.substring(f, 2, F.length(f) - 2), F.lit('""'), F.lit('"')),
        ).otherwise(f),
    )


def _canonical(name: F.Column) -> F.Column:
    out = name
    for header, canonical in HEADER_NAMES.items():
        out = F.when(name == header, F.lit(canonical)).otherwise(out)
    return out


def _missing(header: F.Column) -> F.Column:
    """The required columns that a header lacks, in order."""
    return F.array_except(F.array(*[F.lit(c) for c in REQUIRED]), header)


def validation(uploads: DataFrame) -> DataFrame:
    """Per upload: ``ok``, the required columns its header lacks (in order) and its field count."""
    return validate_records(records(uploads))


def validate_records(split: DataFrame) -> DataFrame:
    """:func:`validation` of uploads already split by :func:`records`."""
    header = F.coalesce(F.col("header"), F.array().cast("array<string>"))
    heads = split.select("upload_id", header.alias("header"))
    return heads.select(
        "upload_id",
        (F.size(_missing(F.col("header"))) == 0).alias("ok"),
        _missing(F.col("header")).alias("missing_columns"),
        F.size("header").cast("int").alias("n_columns"),
    )


def parse(uploads: DataFrame, tokens=DEFAULT.null_tokens) -> DataFrame:
    """Article rows of every valid upload: ``upload_id``, ``line_no`` and the ten canonical columns.

    Columns are matched by header name; absent optional columns and missing trailing
    fields are null; extra columns are dropped; null tokens become null. ``line_no``
    numbers the records after the header from 1.
    """
    return parse_records(records(uploads), tokens)


def parse_records(split: DataFrame, tokens=DEFAULT.null_tokens) -> DataFrame:
    """:func:`parse` of uploads already split by :func:`records`."""
    places = F.transform(F.array(*[F.lit(c) for c in ARTICLE_FIELDS]), lambda c: F.array_position("header", c).cast("int"))
    ok = F.size(_missing(F.col("header"))) == 0
    files = split.select("upload_id", ok.alias("ok"), places.alias("places"), "records")

    def values(fields: F.Column) -> F.Column:
        found = F.transform("places", lambda i: F.when(i > 0, F.try_element_at(fields, i)))
        return F.transform(found, lambda v: null_if_token(v, tokens))

    # Rejected files have no lines. The outer form keeps Spark from splitting files once more to look for empty ones.
    lines = F.when(F.col("ok"), F.transform(F.transform("records", _fields), values))
    data = files.select("upload_id", F.posexplode_outer(lines).alias("line_no", "values")).where("line_no > 0")
    return data.select(
        "upload_id",
        F.col("line_no").cast("long").alias("line_no"),
        *[F.col("values")[i].alias(c) for i, c in enumerate(ARTICLE_FIELDS)],
    )


def failed_uploads(validated: DataFrame) -> DataFrame:
    """Uploads whose header lacks a required column, with the missing names (the quarantine)."""
    return validated.where(~F.col("ok")).select("upload_id", "missing_columns", "n_columns")
