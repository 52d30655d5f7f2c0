"""Streaming deduplication that drops duplicates no matter how late they arrive."""

from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tabwright.functions.hashing import fingerprint
from tabwright.runtime.folders import Folder
from tabwright.streaming.jobs import StreamJob, create_append_job

# Without a watermark, state grows with the number of distinct rows, so keep it on disk in RocksDB.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_ROWS_PER_STATE_PARTITION = 5_000_000
_MIN_STATE_PARTITIONS = 8


def estimate_state_partitions(num_distinct_rows: int) -> int:
    """Estimate the state partition count from the distinct rows over the stream's lifetime."""
    return max(num_distinct_rows // _ROWS_PER_STATE_PARTITION, _MIN_STATE_PARTITIONS)


def deduplicating_job(
    rows: DataFrame, key: str, folder: Folder, state_partitions: int
) -> StreamJob:
    """Create an append job that deduplicates on all columns except `key`, keeping the first row.

    The state store holds a 32-byte fingerprint per distinct row and survives restarts. Its
    partition count is fixed at first start, so base it on expected data volume, not cluster size.
    """
    fingerprinted_df = rows.withColumn(
        "_content", fingerprint(rows, rows.drop(key).columns)
    )
    # Streaming deduplication has no map-side step. Deduplicate each batch before the shuffle to
    # avoid skew from sending every copy of a heavily duplicated row to the same task.
    batch_deduped_df = fingerprinted_df.mapInArrow(
        _deduplicate_within_batches, fingerprinted_df.schema
    )
    deduped_df = batch_deduped_df.dropDuplicates(["_content"]).drop("_content")
    settings = {"spark.sql.shuffle.partitions": str(state_partitions)}
    return replace(
        create_append_job(deduped_df, folder),
        defaults=_ROCKSDB_STATE_SETTINGS,
        settings=settings,
    )


def _deduplicate_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        _, first_indices = np.unique(
            batch["_content"].dictionary_encode().indices, return_index=True
        )
        yield batch.take(first_indices)
