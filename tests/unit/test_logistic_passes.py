"""Test per-batch and per-task data sizes in logistic regression passes, using synthetic data."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pytest import approx

from tabwright.models import logistic, tuning
from tabwright.models.logistic import LogisticParams, fit_logistic
from tabwright.runtime.arrays import reduce_batches
from tabwright.runtime.storage import get_shared_folder

NUM_ROWS = 100_000
FEATURE_NAMES = [f"x{i}" for i in range(18)]
# Each row also stores an intercept term and its label.
TOTAL_BYTES = 8 * NUM_ROWS * (len(FEATURE_NAMES) + 2)


@pytest.fixture
def train(spark):
    """Return a single-partition, 16 MB training set with log-odds `4 * x0 - 2`."""
    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    features = F.array(*[F.rand(100 * i) for i in range(len(FEATURE_NAMES))]).alias(
        "features"
    )
    label = F.expr("int(rand(7) < 1 / (1 + exp(2 - 4 * features[0])))")
    return spark.range(0, NUM_ROWS, 1, 1).select(features).withColumn("y", label)


@pytest.fixture
def passes(monkeypatch):
    """Record block sizes in bytes, nested by task and batch, for each DataFrame a fit scans."""
    sizes_by_df = {}

    def measure_blocks(batches):
        sizes = [
            [len(block.as_buffer()) for block in batch["block"]] for batch in batches
        ]
        yield pa.record_batch(
            {"sizes": pa.array([sizes], pa.list_(pa.list_(pa.int64())))}
        )

    def spy_reduce_batches(blocks_df, *args):
        if blocks_df not in sizes_by_df:
            tasks = blocks_df.mapInArrow(
                measure_blocks, "sizes array<array<long>>"
            ).collect()
            sizes_by_df[blocks_df] = [task.sizes for task in tasks]
        return reduce_batches(blocks_df, *args)

    monkeypatch.setattr(logistic, "reduce_batches", spy_reduce_batches)
    return sizes_by_df.values()


def test_fit_reads_all_rows_in_bounded_batches(train, passes):
    (model,) = fit_logistic(
        train, FEATURE_NAMES, "y", [LogisticParams.glm(0.5, 0.001)]
    ).models
    (tasks,) = passes
    batch_bytes = [sum(batch) for task in tasks for batch in task]
    assert sum(batch_bytes) == TOTAL_BYTES and max(batch_bytes) < 5 << 20
    assert model.weights[0] == approx(4, abs=0.15)


def test_grid_fit_uses_bounded_batches_and_warms_up_on_full_blocks(train, passes):
    grid = [LogisticParams.glm(alpha, 0.001) for alpha in (0, 0.25, 0.5, 0.75, 1)]
    models = fit_logistic(train, FEATURE_NAMES, "y", grid, warm_up_rows=5000).models
    sample, full = sorted(
        passes, key=lambda tasks: sum(sum(map(sum, task)) for task in tasks)
    )
    assert max(sum(batch) for task in full for batch in task) < 5 << 20
    assert all(len(set(sum(task, [])[:-1])) <= 1 for task in sample)
    assert [model.weights[0] for model in models] == approx([4] * 5, abs=0.15)


def assert_split_among_tasks(passes):
    (tasks,) = passes
    task_bytes = [sum(map(sum, task)) for task in tasks]
    assert sum(task_bytes) == TOTAL_BYTES and max(task_bytes) < 5 << 20


def test_task_input_size_stays_near_max_partition_bytes(train, passes, settings):
    settings({"spark.sql.files.maxPartitionBytes": "2m"})
    (model,) = fit_logistic(
        train, FEATURE_NAMES, "y", [LogisticParams.from_c(1.0)]
    ).models
    assert_split_among_tasks(passes)
    assert model.weights[0] == approx(4, abs=0.15)


def test_grid_fit_is_independent_of_partitioning(train, request, settings):
    grid = [
        LogisticParams.from_c(c, ratio) for c in (0.001, 0.1, 10) for ratio in (0, 1)
    ]
    baseline_models = fit_logistic(train, FEATURE_NAMES, "y", grid).models
    settings({"spark.sql.files.maxPartitionBytes": "2m"})
    passes = request.getfixturevalue("passes")
    partitioned_models = fit_logistic(train, FEATURE_NAMES, "y", grid).models
    assert_split_among_tasks(passes)
    for left, right in zip(baseline_models, partitioned_models, strict=True):
        assert [left.intercept, *left.weights] == approx(
            [right.intercept, *right.weights], abs=1e-9
        )


def test_balanced_fit_is_partitioned_and_cleans_up_temp_files(
    spark, train, passes, settings
):
    settings({"spark.sql.files.maxPartitionBytes": "2m"})
    files_before = set(get_shared_folder(spark).names())
    (model,) = fit_logistic(
        train, FEATURE_NAMES, "y", [LogisticParams.from_c(0.1, 0.5, True)]
    ).models
    assert_split_among_tasks(passes)
    assert model.weights[0] == approx(4, abs=0.15)
    assert set(get_shared_folder(spark).names()) <= files_before


def test_grid_validation_scores_are_partitioned(train, settings, monkeypatch):
    task_bytes = []
    original_range_edges = tuning.range_edges

    def spy_range_edges(scored_df, *args):
        sizes_df = scored_df.groupBy(F.spark_partition_id()).agg(
            F.sum(8 * F.size("all_log_odds"))
        )
        task_bytes.extend(size for _, size in sizes_df.collect())
        return original_range_edges(scored_df, *args)

    monkeypatch.setattr(tuning, "range_edges", spy_range_edges)
    settings({"spark.sql.files.maxPartitionBytes": "2m"})
    grid = [LogisticParams.from_c(c) for c in range(1, 11)]
    trials = tuning.tune_logistic(train.limit(5000), train, FEATURE_NAMES, "y", grid)
    assert sum(task_bytes) == 8 * NUM_ROWS * len(grid) and max(task_bytes) < 5 << 20
    assert [trial.log_loss for trial in trials] == approx([0.565] * len(grid), abs=0.01)
