"""Limit memory usage in Python workers, which share executor memory with the JVM heap."""

import pyarrow as pa
from pyspark.sql import SparkSession

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20


def use_small_batches(spark: SparkSession) -> None:
    """Cap Arrow batches at `BATCH_BYTES` for wide rows, unless the session already sets a limit.

    Each batch is buffered off-heap during transfer, and the worker holds it along with the previous
    batch. The setting is not restored, because Spark only reads it when a lazy plan is executed.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def release_freed_memory() -> None:
    """Release unused Arrow memory to the OS so the worker does not retain it in later stages."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
