"""Improve cluster utilization by repartitioning small inputs and running jobs concurrently."""

import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tabwright.runtime.storage import materialize


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of partitions to use when shuffling a large table."""
    configured_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(configured_partitions, spark.sparkContext.defaultParallelism)


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small scan across all cores before expensive per-row work.

    Rows are hash-partitioned by their unique `keys`. A scan with at least one partition per core,
    which includes any large scan, is returned unchanged.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, *keys)
        if df.rdd.getNumPartitions() < num_cores
        else df
    )


def repartition_for_reuse(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition and materialize a reused scan if it would otherwise leave most cores idle."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    is_underpartitioned = 2 * df.rdd.getNumPartitions() < num_cores
    return materialize(df.repartition(num_cores, *keys)) if is_underpartitioned else df


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def time_action(action: Callable[[], Any]) -> tuple[Any, float]:
    """Return an action's result and elapsed seconds. Run it in isolation for comparable timings."""
    start_time = time.perf_counter()
    return action(), time.perf_counter() - start_time
