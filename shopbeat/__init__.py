"""shopbeat: online-retail behaviour analytics on Spark.

The library turns a shop's site-action log, its user, product and city
dimensions and an ad-click topic into reports: top categories and their most
active sessions, each area's leading products with city shares, page-flow
conversion, and running ad-click counters that maintain a blacklist of
abusive users.

Every job is a plain ``DataFrame -> DataFrame`` function built from Spark's
built-in column expressions, so Catalyst can push filters into the Parquet
scan, prune columns and plan partial aggregation. Sub-packages:

``sources``   reading and writing tables, the ad topic and a relational sink
``functions`` column expressions (id lists, ad-log parsing, dates, shares)
``operators`` filters, joins, aggregations and rankings over the tables
``plans``     end-to-end batch jobs that combine operators
``streaming`` Structured Streaming jobs over the ad-click topic
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
