"""Idempotent table sinks for micro-batch output.

``foreachBatch`` may run a micro-batch again after a failure. Every sink here
writes a batch into its own ``batch_id`` partition with dynamic partition
overwrite, so writing the same batch twice leaves the table unchanged.
Running counters are read back with the latest value per key; since a key's
running count only grows, that value is also its largest.

A table gains one partition per micro-batch. Compaction writes the table's
value up to a batch into a new snapshot folder beside it
(``<table>_snapshots/upto_batch=<n>``); readers then take the newest
snapshot plus the batches after it, so older batch partitions are no longer
read. Nothing is deleted: old partitions can be removed by the storage's
retention policy once a snapshot covers them.

A table whose days are read back by every batch keeps whole days instead (see
:func:`renew_days`), so its size and reads do not grow with the batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

BATCH_COLUMN = "batch_id"


def write_batch(df: DataFrame, path: str, batch_id: int, by: tuple[str, ...] = ()) -> None:
    """Replace the ``batch_id`` partition of the table at ``path`` with ``df``.

    ``by`` names columns that partition the table above the batch (for
    example the day), so readers of a few days prune every other folder. A
    batch of counters is small, so its rows are first gathered by those
    columns: one file per folder instead of one per task and folder.
    """
    if by:
        df = df.repartition(*by)
    (
        df.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*by, BATCH_COLUMN)
        .parquet(path)
    )


def _with_batch(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField(BATCH_COLUMN, T.LongType())])


SNAPSHOT_COLUMN = "upto_batch"


def snapshots_path(path: str) -> str:
    """The folder that holds the compacted snapshots of the table at ``path``."""
    return f"{path.rstrip('/')}_snapshots"


def _newest_snapshot(spark: SparkSession, path: str, schema: T.StructType):
    snapshot_schema = T.StructType(list(schema.fields) + [T.StructField(SNAPSHOT_COLUMN, T.LongType())])
    try:
        snapshots = spark.read.schema(snapshot_schema).parquet(snapshots_path(path))
        upto = snapshots.agg(F.max(SNAPSHOT_COLUMN)).first()[0]
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return None, None
    if upto is None:
        return None, None
    rows = (
        snapshots.where(F.col(SNAPSHOT_COLUMN) == upto)
        .select(*schema.fieldNames())
        .withColumn(BATCH_COLUMN, F.lit(upto).cast("long"))
    )
    return rows, upto


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The batch partitions of a sink table, with their ``batch_id``.

    When the table was compacted, the newest snapshot stands in for every
    batch it covers (its rows carry the snapshot's batch id) and only later
    batch partitions are read.
    """
    batches = spark.read.schema(_with_batch(schema)).parquet(path)
    snapshot, upto = _newest_snapshot(spark, path, schema)
    if snapshot is None:
        return batches
    return snapshot.unionByName(batches.where(F.col(BATCH_COLUMN) > upto))


def compact(spark: SparkSession, path: str, schema: T.StructType, upto_batch: int, combine) -> bool:
    """Write the table's value up to ``upto_batch`` as a new snapshot.

    ``combine`` turns the batch rows (with ``batch_id``) into the table's
    value, e.g. the latest row per key. Only batches already committed may
    be compacted. Returns False when that snapshot already exists.
    """
    target = f"{snapshots_path(path)}/{SNAPSHOT_COLUMN}={upto_batch}"
    current = read_batches(spark, path, schema).where(F.col(BATCH_COLUMN) <= upto_batch)
    try:
        combine(current).select(*schema.fieldNames()).write.parquet(target)
    except AnalysisException as err:
        if "PATH_ALREADY_EXISTS" in str(err) or "already exists" in str(err):
            return False
        raise
    return True


def compact_latest(spark: SparkSession, path: str, schema: T.StructType, keys: list[str], upto_batch: int) -> bool:
    """Compact a table of running values: keep the latest row per key."""
    return compact(spark, path, schema, upto_batch, lambda rows: latest_of(rows, keys, schema))


def compact_members(spark: SparkSession, path: str, schema: T.StructType, upto_batch: int) -> bool:
    """Compact a membership table such as a blacklist: keep each member once."""
    return compact(spark, path, schema, upto_batch, lambda rows: rows.select(*schema.fieldNames()).distinct())


def latest_of(batches: DataFrame, keys: list[str], schema: T.StructType) -> DataFrame:
    """One row per key of ``batches`` with the values of its latest ``batch_id``."""
    values = [f.name for f in schema.fields if f.name not in keys]
    latest = batches.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("_v")
    )
    return latest.select(*[F.col(c) if c in keys else F.col(f"_v.{c}").alias(c) for c in schema.fieldNames()])


def latest_values(spark: SparkSession, path: str, schema: T.StructType, keys: list[str]) -> DataFrame:
    """One row per key with the values of the latest batch that wrote it."""
    return latest_of(read_batches(spark, path, schema), keys, schema)


def distinct_members(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Every distinct row ever written to a membership table, such as a blacklist."""
    return read_batches(spark, path, schema).select(*schema.fieldNames()).distinct()


def read_batches_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Like :func:`read_batches`, but an empty frame when nothing was written yet."""
    try:
        df = read_batches(spark, path, schema)
        df.schema  # resolves the path
        return df
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], _with_batch(schema))


SLOT_COLUMN = "slot"


def _stored_days(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Every kept version of the days at ``path``; none if nothing was written yet."""
    fields = [*schema.fields, T.StructField(BATCH_COLUMN, T.LongType()), T.StructField(SLOT_COLUMN, T.IntegerType())]
    try:
        return spark.read.schema(T.StructType(fields)).parquet(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], T.StructType(fields))


def _last_versions(days: DataFrame, schema: T.StructType) -> DataFrame:
    last = days.groupBy("date").agg(F.max(BATCH_COLUMN).alias(BATCH_COLUMN))
    return days.join(last, ["date", BATCH_COLUMN], "left_semi").select(*schema.fieldNames(), BATCH_COLUMN, SLOT_COLUMN)


def renew_days(batch: DataFrame, path: str, batch_id: int, schema: T.StructType, keys: list[str]) -> DataFrame:
    """Write the days that ``batch`` touches anew, with its values in place of earlier ones; returns those days.

    A day has two slots. The new version takes the one that does not hold the last version of an earlier
    batch, so a batch that runs again finds what it found the first time.
    """
    spark = batch.sparkSession
    touched = F.broadcast(batch.select("date").distinct())
    stored = _stored_days(spark, path, schema).where(F.col(BATCH_COLUMN) < batch_id).join(touched, "date", "left_semi")
    before = _last_versions(stored, schema)
    slots = before.groupBy("date").agg((1 - F.max(SLOT_COLUMN)).alias(SLOT_COLUMN))
    rows = before.drop(SLOT_COLUMN).unionByName(batch.select(*schema.fieldNames(), F.lit(batch_id).cast("long").alias(BATCH_COLUMN)))
    renewed = latest_of(rows, keys, schema).join(slots, "date", "left").withColumns(
        {BATCH_COLUMN: F.lit(batch_id).cast("long"), SLOT_COLUMN: F.coalesce(SLOT_COLUMN, F.lit(0))})
    renewed.repartition("date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "date", SLOT_COLUMN).parquet(path)
    written = _stored_days(spark, path, schema).where(F.col(BATCH_COLUMN) == batch_id)
    return written.select(*schema.fieldNames())


def last_days(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The last version of every day of a table written by :func:`renew_days`."""
    return _last_versions(_stored_days(spark, path, schema), schema).select(*schema.fieldNames())
