"""The ad-click topic as a stream or a batch, and publishing clicks to it.

A topic record has a text ``line``, the ``topic_part`` and ``log_offset`` it
was read from and the time it ``received_at``. With the Kafka connector on
the classpath the topic is read with ``format="kafka"``; otherwise a folder
of Parquet (or JSON, ORC, CSV) files with the same columns stands in for it, which is
also how tests drive the stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..functions import format_line


def _from_kafka(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("value").cast("string").alias("line"),
        F.col("partition").cast("int").alias("topic_part"),
        F.col("offset").cast("long").alias("log_offset"),
        F.col("timestamp").alias("received_at"),
    )


def read_ad_stream(spark: SparkSession, path: str | None = None, format: str = "parquet",
                   **options) -> DataFrame:
    """Subscribe to the ad-click topic as a streaming frame of topic records.

    ``format="kafka"`` reads a topic (``subscribe=...``,
    ``kafka.bootstrap.servers=...``) and starts at the latest offset unless a
    checkpoint holds stored ones. Any other file format reads records with
    the topic's columns from ``path``; the stream's checkpoint remembers
    which files were processed, so a restart resumes where it stopped. Plain
    text is refused: without a partition and offset, delivery copies could
    not be told from clicks sent again.
    """
    reader = spark.readStream.format(format)
    if format == "kafka":
        reader = reader.option("startingOffsets", options.pop("startingOffsets", "latest"))
        for key, value in options.items():
            reader = reader.option(key, value)
        return _from_kafka(reader.load())
    if format == "text":
        raise ValueError("text files carry no topic position; store records with the topic's columns")
    for key, value in options.items():
        reader = reader.option(key, value)
    df = reader.schema(schemas.AD_LOG).load(path)
    return df.select(*schemas.AD_LOG.fieldNames())


def ad_lines(clicks: DataFrame) -> DataFrame:
    """Encode parsed clicks as topic lines, with the record each came from.

    ``clicks`` needs ``topic_part``, ``log_offset``, ``event_millis``,
    ``area``, ``city``, ``user_id`` and ``ad_id``; extra fields of the
    original line are not carried over.
    """
    return clicks.select(
        F.col("topic_part").alias("source_part"),
        F.col("log_offset").alias("source_offset"),
        format_line("event_millis", "area", "city", "user_id", "ad_id").alias("line"),
    )


def write_ad_log(lines: DataFrame, path: str | None = None, format: str = "text", **options) -> None:
    """Publish encoded lines to a topic (``format="kafka"``) or a new text folder.

    Kafka records get the line as value and ``<part>:<offset>`` of the source
    record as key, so a consumer can trace a line back to its origin.
    """
    if format == "kafka":
        out = lines.select(
            F.concat_ws(":", "source_part", "source_offset").alias("key"),
            F.col("line").alias("value"),
        )
        writer = out.write.format("kafka")
        for key, value in options.items():
            writer = writer.option(key, value)
        writer.save()
        return
    writer = lines.select("line").write.format(format)
    for key, value in options.items():
        writer = writer.option(key, value)
    writer.save(path)


def read_ad_log_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read back the lines of a text folder written by ``write_ad_log``."""
    return spark.read.text(path).select(F.col("value").alias("line"))
