"""Comma-separated id lists stored as text, read as arrays of longs.

Order and payment rows carry their category and product ids as text such as
``"3,17,17"``. An element counts as an id when, trimmed of spaces, it is a
base-10 integer; empty and non-numeric elements are ignored and repeated ids
are kept, so each occurrence counts.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# One list element that is an id: between commas (or the ends), spaces around it.
ID_ELEMENT = r"(?:^|,) *([+-]?[0-9]+) *(?=,|\z)"
# A whole list whose every element is an id; possessive, so that a list of any length matches in constant stack.
ID_LIST = r"\A *[+-]?[0-9]+ *(?:, *[+-]?[0-9]+ *)*+\z"


def id_list(column) -> Column:
    """Array of the valid ids of a list column that fit a long; empty when the list is null.

    One regular-expression pass extracts the id elements, so no lambda runs
    per element.
    """
    column = F.col(column) if isinstance(column, str) else column
    ids = F.array_compact(F.regexp_extract_all(column, F.lit(ID_ELEMENT), 1).try_cast("array<bigint>"))
    return F.coalesce(ids, F.array().cast("array<bigint>"))


def has_bad_element(column) -> Column:
    """True when a non-null list holds an element that is not an id.

    An empty element or an empty list counts as bad.
    """
    column = F.col(column) if isinstance(column, str) else column
    return column.isNotNull() & ~column.rlike(ID_LIST)
