"""Parsing of ad-click lines: ``<epoch ms> <area> <city> <user_id> <ad_id>``.

Fields are separated by one space. A line is valid when it has at least five
fields and the first, fourth and fifth are base-10 integers; fields after the
fifth are ignored, and a doubled space shifts the fields, which usually makes
the line invalid. Invalid lines are flagged, never raised.

Validity is one regular-expression test on the whole line, and the fields
come from a single ``split`` computed once per row, so parsing stays inside
generated code with no per-field re-scanning.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Reasons a line cannot be parsed, in the order they are tested.
EMPTY_LINE = "empty_line"
TOO_FEW_FIELDS = "too_few_fields"
BAD_NUMBER = "bad_number"

# An integer field; its value must also fit a long.
_INT = r"[+-]?[0-9]+"
# A valid line: integer, area, city, integer, integer, then optionally more fields.
LINE_PATTERN = rf"(?s)\A{_INT} [^ ]* [^ ]* {_INT} {_INT}(?: .*)?\z"

# Fields kept by a split: the five of a click and the rest of the line.
_SPLIT_LIMIT = 6

# The largest epoch-millisecond value a Spark timestamp can hold, either side of 1970.
MAX_EPOCH_MILLIS = 9_223_372_036_854_775


def _col(column) -> Column:
    return F.col(column) if isinstance(column, str) else column


def _in_range(line: Column) -> Column:
    fields = F.split(line, " ", _SPLIT_LIMIT)
    millis, user, ad = (F.try_element_at(fields, F.lit(n)).try_cast("long") for n in (1, 4, 5))
    return millis.between(-MAX_EPOCH_MILLIS, MAX_EPOCH_MILLIS) & user.isNotNull() & ad.isNotNull()


def is_valid_line(line="line") -> Column:
    """True when the line parses; false for null, empty and malformed lines.

    An id beyond a long, or a click time too far from 1970 for a timestamp, counts as malformed.
    """
    line = _col(line)
    return F.coalesce(line.rlike(LINE_PATTERN) & _in_range(line), F.lit(False))


def bad_reason(line="line") -> Column:
    """Why a line cannot be parsed, or null for a valid line."""
    line = _col(line)
    return (
        F.when(line.isNull() | (line == ""), F.lit(EMPTY_LINE))
        .when(F.size(F.split(line, " ", _SPLIT_LIMIT)) < 5, F.lit(TOO_FEW_FIELDS))
        .when(~is_valid_line(line), F.lit(BAD_NUMBER))
    )


PARSED_COLUMNS = ["is_bad", "event_millis", "event_time", "area", "city", "user_id", "ad_id"]


def with_parsed_line(df: DataFrame, line: str = "line") -> DataFrame:
    """``df`` with ``is_bad`` and the typed fields of its line (null on bad rows).

    The split and the validity test are computed in their own projection,
    and the fields are read from them in the next, so each runs once per row.
    """
    staged = df.select(
        "*",
        F.split(F.col(line), " ", _SPLIT_LIMIT).alias("_fields"),
        is_valid_line(line).alias("_valid"),
    )

    def field(position: int) -> Column:
        return F.when(F.col("_valid"), F.try_element_at(F.col("_fields"), F.lit(position)))

    millis = field(1).try_cast("long")
    return staged.select(
        *df.columns,
        (~F.col("_valid")).alias("is_bad"),
        millis.alias("event_millis"),
        F.timestamp_millis(millis).alias("event_time"),
        field(2).alias("area"),
        field(3).alias("city"),
        field(4).try_cast("long").alias("user_id"),
        field(5).try_cast("long").alias("ad_id"),
    )


def format_line(millis, area, city, user_id, ad_id) -> Column:
    """Encode a click as the topic's text line, numbers in plain decimal."""
    cols = [_col(c) for c in (millis, area, city, user_id, ad_id)]
    return F.concat_ws(" ", *[c.cast("string") for c in cols])
