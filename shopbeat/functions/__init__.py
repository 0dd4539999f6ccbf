"""Column expressions shared by the jobs; all are built-in Spark functions."""

from .adlog import bad_reason, format_line, is_valid_line, with_parsed_line
from .idlists import has_bad_element, id_list
from .shares import percent_text, remark, share_tenths
from .times import calendar_date, is_wall_clock, utc_date, utc_date_of_millis, wall_clock_utc, zone_date

__all__ = [
    "bad_reason",
    "calendar_date",
    "format_line",
    "has_bad_element",
    "id_list",
    "is_valid_line",
    "is_wall_clock",
    "percent_text",
    "remark",
    "share_tenths",
    "utc_date",
    "utc_date_of_millis",
    "wall_clock_utc",
    "with_parsed_line",
    "zone_date",
]
