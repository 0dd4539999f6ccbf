"""Where jobs keep checkpoints, stream state and intermediate tables.

Everything lies under the shared folder that a cluster names in ``spark.checkpoint.dir``. A session
without that setting uses its warehouse folder, which every executor can reach as well.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_CONF_KEY = "spark.checkpoint.dir"
_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up if the session has none."""
    sc = spark.sparkContext
    root = sc.getConf().get(_CONF_KEY) or spark.conf.get(_CONF_KEY, None)
    if not root:
        root = sc.getCheckpointDir() or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints"
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{job}/{uuid.uuid4().hex}"


def job_folder(spark: SparkSession, job: str) -> str:
    """A stable folder under the checkpoint root, shared by every run of a job."""
    return f"{checkpoint_root(spark)}/{job}"


@contextmanager
def freed_shuffles(spark: SparkSession) -> Iterator[None]:
    """Spark deletes the shuffle files of every query in this block as soon as the query has ended.

    A job of many steps that stores the result of each then needs disk for its largest step, not for all of them.
    """
    before = spark.conf.get(_CLEANUP_KEY)
    spark.conf.set(_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_CLEANUP_KEY, before)
