"""Dropping topic records that were delivered before, with one bit of state per record.

A topic numbers the records of each partition from 0 without gaps. State therefore holds a bitmap for every
``BLOCK`` consecutive offsets of a partition, instead of a key for every record, and a copy is found however
late it arrives. Rows reach the bitmaps in Arrow batches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

BLOCK = 1 << 15


def _first_deliveries(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The rows of one block whose offset was not seen before; marks them as seen."""
    seen = np.zeros(BLOCK, dtype=bool)
    if state.exists:
        seen = np.unpackbits(np.frombuffer(state.get[0], dtype=np.uint8)).astype(bool)
    for batch in batches:
        offsets = batch["log_offset"] % BLOCK
        first = ~(seen[offsets] | offsets.duplicated().to_numpy())
        seen[offsets] = True
        yield batch.loc[first].drop(columns="_block")
    state.update((np.packbits(seen).tobytes(),))


def drop_copies(records: DataFrame) -> DataFrame:
    """A stream's rows, one for each ``topic_part`` and ``log_offset``, which must not be null.

    Timestamps pass as whole microseconds, so that any that Spark can hold keeps its value.
    """
    times = [f.name for f in records.schema.fields if isinstance(f.dataType, T.TimestampType)]
    plain = records.withColumns({name: F.unix_micros(name) for name in times})
    blocks = plain.withColumn("_block", F.floor(F.col("log_offset") / BLOCK))
    fresh = blocks.groupBy("topic_part", "_block").applyInPandasWithState(
        _first_deliveries, plain.schema, "seen binary", "append", GroupStateTimeout.NoTimeout)
    return fresh.withColumns({name: F.timestamp_micros(name) for name in times})
