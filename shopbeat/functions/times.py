"""Date and time columns that do not depend on the session time zone.

Action times are wall-clock text with no zone, ad clicks are epoch
milliseconds. The helpers below compute instants and calendar days with
integer arithmetic, so a job gives the same answer whatever
``spark.sql.session.timeZone`` a caller runs with.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
DATETIME_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

MILLIS_PER_DAY = 86_400_000
MICROS_PER_DAY = 86_400_000_000


def _col(column) -> Column:
    return F.col(column) if isinstance(column, str) else column


def calendar_date(column) -> Column:
    """A ``yyyy-MM-dd`` text as a date; null unless it is a real calendar day.

    The shape is checked by a pattern and the value by Spark's date cast,
    which needs no formatter per row.
    """
    column = _col(column)
    return F.when(column.rlike(DATE_PATTERN), column.try_cast("date"))


def is_calendar_date(column) -> Column:
    """True when the text is a real ``yyyy-MM-dd`` calendar day."""
    column = _col(column)
    return F.coalesce(column.rlike(DATE_PATTERN) & column.try_cast("date").isNotNull(), F.lit(False))


def wall_clock_utc(column) -> Column:
    """A ``yyyy-MM-dd HH:mm:ss`` text read as UTC wall-clock time.

    Null unless the text has exactly that shape and names a real time. The
    instant is computed from the fields, so the session time zone plays no
    part.
    """
    column = _col(column)
    day = F.substring(column, 1, 10).try_cast("date")
    seconds = (
        F.unix_date(day).cast("long") * 86_400
        + F.substring(column, 12, 2).try_cast("int") * 3_600
        + F.substring(column, 15, 2).try_cast("int") * 60
        + F.substring(column, 18, 2).try_cast("int")
    )
    return F.when(is_wall_clock(column), F.timestamp_seconds(seconds))


def is_wall_clock(column) -> Column:
    """True when the text is an exact ``yyyy-MM-dd HH:mm:ss`` calendar time."""
    column = _col(column)
    valid = column.rlike(DATETIME_PATTERN) & column.try_cast("timestamp_ntz").isNotNull()
    return F.coalesce(valid, F.lit(False))


def utc_date_of_millis(millis) -> Column:
    """The UTC calendar day of an epoch-millisecond value."""
    return F.date_from_unix_date(F.floor(_col(millis) / F.lit(MILLIS_PER_DAY)).cast("int"))


def utc_date(timestamp) -> Column:
    """The UTC calendar day of a timestamp."""
    micros = F.unix_micros(_col(timestamp))
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def zone_date(timestamp, zone: str) -> Column:
    """The calendar day of a timestamp in a named time zone."""
    return utc_date(F.from_utc_timestamp(_col(timestamp), zone))
