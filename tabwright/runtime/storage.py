"""Persist intermediate results to shared storage so they survive executor loss."""

import tempfile
import uuid
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tabwright.functions.names import column
from tabwright.runtime.folders import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
RESULTS_SETTING = "spark.tabwright.results.dir"
# Readers buffer a whole row group, and by default the writer only checks its size every 100 rows.
_WIDE_ROW_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 2 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
}

_scratch_folders: defaultdict[str, list[Folder]] = defaultdict(list)


def get_shared_folder(spark: SparkSession) -> Folder:
    """This application's folder under `spark.checkpoint.dir`.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir is not None:
        if current_dir is None or not Folder(spark, configured_dir).contains(
            current_dir
        ):
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tabwright-"))
    return Folder(spark, sc.getCheckpointDir())


def new_results_folder(spark: SparkSession, prefix: str) -> Folder:
    """Return a uniquely named folder for a run's persistent results.

    It is located under `spark.tabwright.results.dir` if set, otherwise under the shared folder.
    """
    configured_dir = spark.conf.get(RESULTS_SETTING, None)
    parent = (
        get_shared_folder(spark)
        if configured_dir is None
        else Folder(spark, configured_dir)
    )
    return parent.subfolder(_unique_name(prefix))


def new_scratch_folder(spark: SparkSession) -> Folder:
    """Return a new scratch folder on shared storage, to be cleaned up by `release_scratch`."""
    folder = get_shared_folder(spark).subfolder(_unique_name("scratch"))
    _scratch_folders[spark.sparkContext.applicationId].append(folder)
    return folder


def release_scratch(spark: SparkSession) -> None:
    """Delete this application's scratch data and checkpoints, invalidating dependent DataFrames."""
    for folder in _scratch_folders.pop(spark.sparkContext.applicationId, []):
        folder.remove()


def freeze(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to truncate lineage. Best for results that are read in full."""
    spark = rows.sparkSession
    get_shared_folder(spark)
    checkpointed_df = rows.checkpoint()
    checkpoint_file = (
        checkpointed_df._jdf.queryExecution().analyzed().rdd().getCheckpointFile()
    )
    if checkpoint_file.isDefined():
        _scratch_folders[spark.sparkContext.applicationId].append(
            Folder(spark, checkpoint_file.get())
        )
    return checkpointed_df


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` on the executors until the context exits. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def stored_for_passes(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize very wide `rows` as compressed Parquet on shared storage, deleting it on exit.

    A cached partition holds a task's entire output, which can be many times the input split size.
    Reading from files creates new splits, so no task exceeds `spark.sql.files.maxPartitionBytes`.
    """
    folder = new_scratch_folder(rows.sparkSession)
    try:
        rows.write.options(**_WIDE_ROW_OPTIONS).parquet(folder.path)
        yield rows.sparkSession.read.schema(rows.schema).parquet(folder.path)
    finally:
        folder.remove()


def materialize(
    rows: DataFrame, path: str | None = None, partition_by: str | None = None
) -> DataFrame:
    """Write `rows` as a new Parquet table, by default in a scratch folder, and read it back.

    Unlike `freeze`, this allows column pruning, partition pruning and row group skipping.
    """
    spark = rows.sparkSession
    path = path or new_scratch_folder(spark).path
    rows.write.parquet(path, partitionBy=partition_by)
    parquet_df = spark.read.schema(rows.schema).parquet(path)
    return (
        parquet_df
        if partition_by is None
        else parquet_df.select(*map(column, rows.columns))
    )


def materialize_bucketed(rows: DataFrame, num_buckets: int, *keys: str) -> DataFrame:
    """Like `materialize`, but bucket by `keys` so repeated aggregations on them avoid a shuffle.

    Spark only reads bucketing metadata from the catalog, so the table is briefly registered there.
    """
    spark = rows.sparkSession
    name = f"tabwright_{uuid.uuid4().hex}"
    writer = rows.repartition(num_buckets, *keys).write.bucketBy(num_buckets, *keys)
    try:
        writer.saveAsTable(name, format="parquet", path=new_scratch_folder(spark).path)
        return spark.table(name)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def _unique_name(prefix: str) -> str:
    return f"{prefix}-{uuid.uuid4().hex[:12]}"
