"""Sources and sinks: stored tables, the ad-click topic and relational tables."""

from .ad_topic import ad_lines, read_ad_log_lines, read_ad_stream, write_ad_log
from .tables import (
    ReportTables,
    ShopTables,
    read_catalog_table,
    read_partitioned,
    read_table,
    reload_dates,
    replace_partitions,
    save_table,
    store_partitioned,
    store_tables,
    typed_actions,
)

__all__ = [
    "ReportTables",
    "ShopTables",
    "ad_lines",
    "read_ad_log_lines",
    "read_ad_stream",
    "read_catalog_table",
    "read_partitioned",
    "read_table",
    "reload_dates",
    "replace_partitions",
    "save_table",
    "store_partitioned",
    "store_tables",
    "typed_actions",
    "write_ad_log",
]
