"""A streaming file source, and jobs that update a table incrementally by append or merge."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tabwright.functions.names import quoted
from tabwright.runtime.folders import Folder
from tabwright.streaming.merged_table import Merge, MergedTable

BATCH_BYTES = 64 << 30


@dataclass(frozen=True)
class StreamJob:
    """A checkpointed streaming write, with a callable that reads its current output."""

    spark: SparkSession
    writer: DataStreamWriter
    result: Callable[[], DataFrame]
    defaults: Mapping[str, str] = field(default_factory=dict)
    """Per-stream settings that apply only if not already set on the session."""
    settings: Mapping[str, str] = field(default_factory=dict)
    """Per-stream settings that override the session configuration."""

    def start(self, **trigger) -> StreamingQuery:
        """Start or resume the query with the given trigger, e.g. `processingTime="1 minute"`."""
        writer = self.writer.trigger(**(trigger or {"processingTime": "0 seconds"}))
        conf = self.spark.conf
        unset_defaults = {
            key: value
            for key, value in self.defaults.items()
            if conf.get(key, None) is None
        }
        overrides = unset_defaults | dict(self.settings)
        original_settings = {key: conf.get(key, None) for key in overrides}
        for key, value in overrides.items():
            conf.set(key, value)
        try:
            return writer.start()
        finally:
            for key, value in original_settings.items():
                if value is None:
                    conf.unset(key)
                else:
                    conf.set(key, value)

    def catch_up(self) -> None:
        """Resume the query, process all available data, and stop."""
        self.start(availableNow=True).awaitTermination()


def read_file_stream(
    spark: SparkSession,
    landing_dir: str,
    column_types: Mapping[str, str],
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream Parquet files arriving anywhere under `landing_dir` in size-limited micro-batches."""
    schema = ", ".join(
        f"{quoted(name)} {dtype}" for name, dtype in column_types.items()
    )
    return (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", True)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(landing_dir)
    )


def create_append_job(df: DataFrame, folder: Folder) -> StreamJob:
    """Create a job that appends each row exactly once to the Parquet table at `<folder>/table`."""
    spark = df.sparkSession
    table_path = folder.child("table")
    writer = df.writeStream.format("parquet").options(
        path=table_path, checkpointLocation=folder.child("checkpoint")
    )
    return StreamJob(
        spark, writer, lambda: spark.read.schema(df.schema).parquet(table_path)
    )


def create_merge_job(changes: DataFrame, folder: Folder, merge: Merge) -> StreamJob:
    """Create a job that merges `changes` exactly once into a `MergedTable` at `<folder>/table`."""
    table = MergedTable(folder.subfolder("table"), merge(changes).schema, merge)
    writer = changes.writeStream.foreachBatch(table.apply).option(
        "checkpointLocation", folder.child("checkpoint")
    )
    return StreamJob(changes.sparkSession, writer, table.read)
