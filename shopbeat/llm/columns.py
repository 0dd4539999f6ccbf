"""Column names of callers' tables, kept apart from those that operators make."""

from __future__ import annotations

from pyspark.sql import DataFrame


def set_aside(documents: DataFrame, *used: str) -> DataFrame:
    """The documents with every column but ``used`` named by its place (``_0``, ``_1``, ...), so that none clashes."""
    return documents.toDF(*(name if name in used else f"_{nth}" for nth, name in enumerate(documents.columns)))
