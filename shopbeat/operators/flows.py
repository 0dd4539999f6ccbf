"""Page-to-page moves within sessions and single-step conversion along a path.

Rows of a session are ordered by action time, then page; rows whose time is
not an exact ``yyyy-MM-dd HH:mm:ss`` drop first. A move is a pair of
consecutive rows.

A session is cut into time slices (the hour by default): moves inside a
slice come from ``lead`` over a window partitioned by session and slice, and
the move that crosses into the next non-empty slice pairs the slice's last
row with the next slice's first row, found by a second ``lead`` over one
summary row per slice. No window partition ever holds more than one slice of
one session, so a crawler session with a large share of all rows is spread
over many tasks instead of landing in one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import is_wall_clock

DEFAULT_PATH = (1, 2, 3, 4, 5, 6, 7)


def timed_rows(actions: DataFrame) -> DataFrame:
    """Rows with a valid action time, reduced to the columns a move needs."""
    return actions.where(is_wall_clock("action_time")).select("session_id", "action_time", "page_id")


HOUR, MINUTE = 13, 16


def _marked_rows(actions: DataFrame, slice_chars: int) -> DataFrame:
    """Timed rows with the next page within their slice and their place in it."""
    rows = timed_rows(actions).withColumn("_slice", F.substring("action_time", 1, slice_chars))
    in_slice = Window.partitionBy("session_id", "_slice").orderBy("action_time", "page_id")
    return rows.select(
        "session_id", "_slice", "page_id",
        F.lead("page_id").over(in_slice).alias("_next"),
        F.row_number().over(in_slice).alias("_pos"),
    )


def _crossing_moves(marked: DataFrame) -> DataFrame:
    """Moves from the last row of each slice to the first row of the session's next slice."""
    bounds = marked.where((F.col("_pos") == 1) | F.col("_next").isNull())
    by_session = Window.partitionBy("session_id").orderBy("_slice", "_pos")
    return (
        bounds.select(
            F.col("page_id").alias("from_page"),
            F.lead("page_id").over(by_session).alias("to_page"),
            F.col("_next").isNull().alias("_last"),
        )
        .where(F.col("_last") & F.col("to_page").isNotNull())
        .drop("_last")
    )


def page_moves(actions: DataFrame, slice_chars: int = HOUR) -> DataFrame:
    """Every move: ``from_page`` and ``to_page`` of consecutive rows of a session.

    ``slice_chars`` is the length of the time prefix that names a slice
    (13 for hours, 16 for minutes).
    """
    marked = _marked_rows(actions, slice_chars)
    inner = marked.where(F.col("_next").isNotNull()).select(
        F.col("page_id").alias("from_page"), F.col("_next").alias("to_page")
    )
    return inner.unionByName(_crossing_moves(marked))


def page_transition_counts(actions: DataFrame, slice_chars: int = HOUR) -> DataFrame:
    """Direct moves between every pair of pages, with at least one move."""
    return (
        page_moves(actions, slice_chars)
        .groupBy("from_page", "to_page")
        .agg(F.count(F.lit(1)).alias("move_count"))
    )


def page_flow_conversion(actions: DataFrame, path=DEFAULT_PATH, slice_chars: int = HOUR) -> DataFrame:
    """Single-step conversion for each adjacent pair (a, b) of ``path``.

    ``move_count`` is moves from a directly to b, ``visit_count`` the rows on
    page a, and ``rate`` their ratio (null without visits). Every timed row
    is a visit and carries its in-slice move; crossing moves are added, and
    all pairs come from one global aggregation of conditional counts, which
    Spark computes partially in every task, then unpivots to one row per
    pair.
    """
    path = [int(p) for p in path]
    pairs = list(zip(path, path[1:]))
    marked = _marked_rows(actions, slice_chars)
    rows = marked.select(F.col("page_id").alias("from_page"), F.col("_next").alias("to_page"),
                         F.lit(True).alias("is_row"))
    events = rows.unionByName(_crossing_moves(marked).withColumn("is_row", F.lit(False)))
    aggs = []
    for i, (a, b) in enumerate(pairs):
        aggs.append(F.count_if((F.col("from_page") == a) & (F.col("to_page") == b)).alias(f"m{i}"))
        aggs.append(F.count_if(F.col("is_row") & (F.col("from_page") == a)).alias(f"v{i}"))
    totals = events.agg(*aggs)
    stacked = totals.select(
        F.explode(
            F.array(*[
                F.struct(F.lit(a).cast("long").alias("from_page"), F.lit(b).cast("long").alias("to_page"),
                         F.col(f"m{i}").alias("move_count"), F.col(f"v{i}").alias("visit_count"))
                for i, (a, b) in enumerate(pairs)
            ])
        ).alias("p")
    ).select("p.*")
    return stacked.withColumn(
        "rate", F.try_divide(F.col("move_count").cast("double"), F.col("visit_count").cast("double"))
    )
