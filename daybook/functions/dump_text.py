"""The text-dump format as column expressions.

A dump line is a record as a database export writes it: fields separated by
``,``; a backslash escapes ``,``, ``\\`` and a line break; nothing is quoted; a
whole field ``\\N`` is NULL.  Spark's CSV reader splits at escaped commas, so
the split is done with one escape-aware regular expression that runs inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field followed by its comma; the unrolled loop keeps the regex engine's
# recursion depth proportional to the number of escapes, not to field length.
FIELD_PATTERN = r"([^,\\]*+(?:\\[\s\S][^,\\]*+)*+),"
# A line that ends inside an escape was cut by an escaped line break.
CUT_LINE_PATTERN = r"(?<!\\)(?:\\\\)*\\\z"
# A comma that no backslash precedes.
BARE_COMMA_PATTERN = r",(?<!\\,)"
NULL_TOKEN = "\\N"
INTEGER_PATTERN = r"\A-?[0-9]+\z"
# The same before unescaping: an escaped sign or digit stands for itself.
RAW_INTEGER_PATTERN = r"\A(?:\\?-)?(?:\\?[0-9])++\z"
DATETIME_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
DATETIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def split_raw(line: Column) -> Column:
    """Raw (still escaped) fields of a dump line, as an array of strings.

    A line cut after its escaping backslash gets the line break back, so the
    last field keeps the character the backslash escaped.

    In a line without two backslashes in a row, the escaped commas are those after a
    backslash. Most lines are like that, and splitting them at the other commas is faster.
    """
    padded = F.when(line.rlike(CUT_LINE_PATTERN), F.concat(line, F.lit("\n,"))).otherwise(
        F.concat(line, F.lit(",")))
    return F.when(line.contains("\\\\") | line.endswith("\\"), F.regexp_extract_all(padded, F.lit(FIELD_PATTERN), 1)) \
        .otherwise(F.split(line, BARE_COMMA_PATTERN))


def unescape(raw: Column) -> Column:
    """Field value: ``\\N`` is NULL, ``\\x`` stands for ``x``."""
    return F.when(~raw.contains("\\"), raw).when(raw != F.lit(NULL_TOKEN), F.regexp_replace(raw, r"\\([\s\S])", "$1"))


def field(raw_fields: Column, position: int) -> Column:
    """Unescaped value at a zero-based position; NULL when the line is shorter."""
    return unescape(F.get(raw_fields, position))


def integer_field(raw_fields: Column, position: int, type_name: str) -> Column:
    """``to_integer`` of the value at a zero-based position, in fewer steps than by way of ``field``."""
    raw = F.get(raw_fields, position)
    return F.when(raw.rlike(RAW_INTEGER_PATTERN), F.replace(raw, F.lit("\\"), F.lit("")).try_cast(type_name))


def to_integer(value: Column, type_name: str) -> Column:
    """Number of an optional ``-`` and ASCII digits that fit the integer type; NULL for anything else."""
    return F.when(value.rlike(INTEGER_PATTERN), value.try_cast(type_name))


def to_datetime(value: Column) -> Column:
    """Timestamp of a real ``yyyy-MM-dd HH:mm:ss`` value; NULL for anything else, zero dates included."""
    return F.when(value.rlike(DATETIME_PATTERN), value.try_cast("timestamp_ntz"))


def valid_integer(value: Column, type_name: str) -> Column:
    """Optional ``-`` and ASCII digits that fit the integer type; NULL is invalid."""
    return to_integer(value, type_name).isNotNull()


def valid_datetime(value: Column) -> Column:
    """NULL, or a real ``yyyy-MM-dd HH:mm:ss`` value (zero dates are invalid)."""
    return value.isNull() | to_datetime(value).isNotNull()


def escape(value: Column) -> Column:
    """Inverse of :func:`unescape` for one field; NULL becomes ``\\N``."""
    return F.coalesce(F.regexp_replace(value, r"([\\,\n])", r"\\$1"), F.lit(NULL_TOKEN))
