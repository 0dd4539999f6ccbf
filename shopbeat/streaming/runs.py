"""Runnable streaming jobs over the stored ad log of a table folder.

Each function streams ``<root>/ads_log.parquet`` from its start through one
of the jobs of :mod:`shopbeat.streaming.jobs`, drains it (``availableNow``),
and returns the job's published result. Checkpoints and sinks go to a new
folder under the session's shared checkpoint folder, so every call is a
fresh run. Production runs call the jobs directly with a Kafka source and a
processing-time trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from .. import schemas
from ..operators.ads import ad_blacklist
from ..sources.ad_topic import read_ad_stream
from ..sources.tables import read_table, table_path
from ..workspace import checkpoint_root, run_folder
from . import jobs

ARCHIVE = T.StructType([
    T.StructField("topic_part", T.IntegerType()),
    T.StructField("log_offset", T.LongType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("area", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("ad_id", T.LongType()),
])
QUARANTINE = T.StructType(list(schemas.AD_LOG.fields) + [T.StructField("reason", T.StringType())])


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def stream_session(spark: SparkSession, state_partitions: int | None = None) -> SparkSession:
    """A session for a new stream, with the caller's settings and its state in RocksDB.

    A stream fixes its state store and the number of its state partitions
    when its checkpoint is created. Here state lies outside the JVM's heap,
    unless the caller's session names another store, and is split into
    ``state_partitions``, by default the cluster's parallelism. The caller's
    session is left as it is.
    """
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            session.conf.set(key, value)
    parts = state_partitions or max(1, spark.sparkContext.defaultParallelism)
    session.conf.set("spark.sql.shuffle.partitions", str(parts))
    if STATE_STORE not in spark.conf.getAll:
        session.conf.set(STATE_STORE, ROCKSDB)
    return session


def _source(spark: SparkSession, root: str) -> DataFrame:
    # a file stream takes a plain path for a folder; as a pattern it may name a folder of files or one file
    return read_ad_stream(stream_session(spark), f"{table_path(root, 'ads_log')[:-1]}[t]")


def _drain(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _folder(spark: SparkSession, job: str) -> str:
    checkpoint_root(spark)
    return run_folder(spark, job)


def _read(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{folder}/files").select(*schema.fieldNames())


def stream_ad_blacklist(spark: SparkSession, root: str) -> DataFrame:
    """The blacklist after the whole log has streamed through the blacklist job."""
    folder = _folder(spark, "stream_ad_blacklist")
    _drain(jobs.run_blacklist(_source(spark, root), folder, trigger=jobs.DRAIN))
    return jobs.read_blacklist(spark, folder)


def stream_state_sink(spark: SparkSession, root: str) -> DataFrame:
    """The counters the blacklist job published, latest value per key."""
    folder = _folder(spark, "stream_state_sink")
    _drain(jobs.run_blacklist(_source(spark, root), folder, trigger=jobs.DRAIN))
    return jobs.read_daily_counters(spark, folder)


def stream_daily_clicks(spark: SparkSession, root: str) -> DataFrame:
    """Running clicks per UTC day, user and ad after the whole log has streamed through."""
    folder = _folder(spark, "stream_daily_clicks")
    _drain(jobs.run_daily_clicks(_source(spark, root), folder, trigger=jobs.DRAIN))
    return jobs.read_daily_counters(spark, folder)


def stream_daily_city_ad_clicks(spark: SparkSession, root: str) -> DataFrame:
    """Running clicks per UTC day, area, city and ad after the whole log has streamed through."""
    folder = _folder(spark, "stream_daily_city_ad_clicks")
    _drain(jobs.run_city_clicks(_source(spark, root), folder, trigger=jobs.DRAIN))
    return jobs.read_city_counters(spark, folder)


def stream_area_top_ads(spark: SparkSession, root: str) -> DataFrame:
    """The published top-3 ads per UTC day and area after the whole log has streamed through."""
    folder = _folder(spark, "stream_area_top_ads")
    _drain(jobs.run_area_top_ads(_source(spark, root), folder, trigger=jobs.DRAIN))
    return jobs.read_area_ranking(spark, folder)


def stream_ad_clicks_sliding(spark: SparkSession, root: str) -> DataFrame:
    """Clicks per ad in sliding one-hour windows, with a watermark that drops late clicks."""
    folder = _folder(spark, "stream_ad_clicks_sliding")
    _drain(jobs.run_sliding_clicks(_source(spark, root), folder, trigger=jobs.DRAIN))
    return jobs.read_sliding_counters(spark, folder)


def stream_file_sink(spark: SparkSession, root: str) -> DataFrame:
    """The parsed valid clicks the stream archived to files (copies included)."""
    folder = _folder(spark, "stream_file_sink")
    _drain(jobs.run_archive(_source(spark, root), folder, trigger=jobs.DRAIN))
    return _read(spark, folder, ARCHIVE)


def stream_ad_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """The unreadable records the stream diverted to its quarantine, with the reason."""
    folder = _folder(spark, "stream_ad_quarantine")
    _drain(jobs.run_quarantine(_source(spark, root), folder, trigger=jobs.DRAIN))
    return _read(spark, folder, QUARANTINE)


def stream_dedupe_ad_log(spark: SparkSession, root: str) -> DataFrame:
    """The topic records the stream passed on, each partition and offset once."""
    folder = _folder(spark, "stream_dedupe_ad_log")
    _drain(jobs.run_dedupe(_source(spark, root), folder, trigger=jobs.DRAIN))
    return _read(spark, folder, schemas.AD_LOG)


def read_ad_stream_job(spark: SparkSession, root: str) -> DataFrame:
    """Every topic record as read by the stream source, archived unchanged."""
    folder = _folder(spark, "read_ad_stream")
    _drain(jobs.run_raw_archive(_source(spark, root), folder, trigger=jobs.DRAIN))
    return _read(spark, folder, schemas.AD_LOG)


def stream_clean_ad_clicks(spark: SparkSession, root: str) -> DataFrame:
    """Valid clicks of users not on the blacklist computed beforehand over the whole log."""
    folder = _folder(spark, "stream_clean_ad_clicks")
    listed_path = f"{folder}/blacklist"
    ad_blacklist(read_table(spark, root, "ads_log")).write.parquet(listed_path)
    source = _source(spark, root)
    listed = source.sparkSession.read.parquet(listed_path)
    _drain(jobs.run_clean_clicks(source, listed, folder, trigger=jobs.DRAIN))
    return _read(spark, folder, ARCHIVE)
