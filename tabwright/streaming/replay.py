"""Backfill a streaming job by replaying a stored table in micro-batches."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.functions.names import column
from tabwright.runtime.folders import Folder
from tabwright.runtime.storage import new_scratch_folder
from tabwright.streaming.jobs import BATCH_BYTES, StreamJob, read_file_stream

JobFactory = Callable[[DataFrame], StreamJob]


def replay(
    spark: SparkSession,
    path: str,
    column_types: Mapping[str, str],
    job_factory: JobFactory,
    num_batches: int = 3,
) -> DataFrame:
    """Stream the Parquet table at `path` through a job and return the job's final result.

    A table with at least `num_batches` files is streamed in place, so a later run from the same
    checkpoint reads only unprocessed files. A micro-batch cannot be smaller than one file, so a
    table with fewer files is first hash-partitioned into batches.
    """
    source_df = spark.read.parquet(path)
    cast_cols = [column(name).cast(dtype) for name, dtype in column_types.items()]
    if len(source_df.inputFiles()) < num_batches:
        return _replay_in_batches(
            source_df.select(*cast_cols), column_types, job_factory, num_batches
        )
    batch_bytes = min(Folder(spark, path).size() // num_batches, BATCH_BYTES)
    reader = spark.readStream.schema(source_df.schema).option(
        "maxBytesPerTrigger", batch_bytes
    )
    job = job_factory(reader.parquet(path).select(*cast_cols))
    job.catch_up()
    return job.result()


def _replay_in_batches(
    df: DataFrame,
    column_types: Mapping[str, str],
    job_factory: JobFactory,
    num_batches: int,
) -> DataFrame:
    """Replay rows in batches hash-partitioned on the first column, so they arrive out of order.

    The job stops after each batch and resumes from its checkpoint for the next, as it would
    under a scheduler.
    """
    spark = df.sparkSession
    scratch_dir = new_scratch_folder(spark)
    staging_dir = scratch_dir.subfolder("waiting")
    landing_dir = scratch_dir.subfolder("landing")
    batch_col = F.pmod(F.xxhash64(column(df.columns[0])), F.lit(num_batches))
    df.withColumn("delivery", batch_col).write.partitionBy("delivery").parquet(
        staging_dir.path
    )

    landing_dir.create()
    job = job_factory(read_file_stream(spark, landing_dir.path, column_types))
    for batch_index in range(num_batches):
        if staging_dir.has(f"delivery={batch_index}"):
            staging_dir.move(
                f"delivery={batch_index}", landing_dir, f"delivery-{batch_index}"
            )
        job.catch_up()
    return job.result()
