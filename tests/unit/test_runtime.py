import pickle
import subprocess
import sys
from types import SimpleNamespace

import pytest
from pyspark import cloudpickle

from tabwright.errors import TooLargeError
from tabwright.neighbours.blocks import Block
from tabwright.runtime.parallel import run_concurrently, spread
from tabwright.runtime.small import collect_sorted
from tabwright.runtime.storage import (
    RESULTS_SETTING,
    freeze,
    new_results_folder,
    release_scratch,
    new_scratch_folder,
    get_shared_folder,
    materialize,
)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_shared_folder_is_reused_within_application(spark):
    assert get_shared_folder(spark).path == get_shared_folder(spark).path


def test_release_scratch_deletes_only_scratch_folders(spark, tmp_path):
    scratch = new_scratch_folder(spark)
    results = new_results_folder(spark, "results")
    for folder in (scratch, results):
        folder.write_json("note.json", {})
    saved_df = materialize(spark.range(3), str(tmp_path / "named"))
    release_scratch(spark)
    assert (
        not scratch.has("note.json")
        and results.has("note.json")
        and saved_df.count() == 3
    )


def test_release_scratch_deletes_frozen_tables(spark):
    initial_names = set(get_shared_folder(spark).names())
    frozen_df = freeze(spark.range(3))
    assert (
        frozen_df.count() == 3 and set(get_shared_folder(spark).names()) - initial_names
    )
    release_scratch(spark)
    assert not set(get_shared_folder(spark).names()) - initial_names


def test_results_path_is_configurable_separately_from_scratch(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(RESULTS_SETTING, str(tmp_path))
    assert new_results_folder(session, "report").path.startswith(str(tmp_path))
    assert not new_scratch_folder(session).path.startswith(str(tmp_path))


def test_collect_sorted_raises_instead_of_truncating(spark):
    assert collect_sorted(spark.range(2), ["id"], 2, "ids") == [(0,), (1,)]
    with pytest.raises(TooLargeError, match="more than 2 ids"):
        collect_sorted(spark.range(3), ["id"], 2, "ids")


def test_spread_repartitions_only_underpartitioned_scans(spark):
    partitioned_df = spark.range(0, 100, 1, 64)
    assert spread(partitioned_df, "id") is partitioned_df
    cores = spark.sparkContext.defaultParallelism
    assert spread(spark.range(0, 100, 1, 1), "id").rdd.getNumPartitions() == cores


def test_run_concurrently_propagates_action_failure(spark):
    assert run_concurrently(spark, spark.range(2).count, spark.range(3).count) == [2, 3]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(2).count, lambda: 1 / 0)


def test_task_code_unpickles_without_package_installed(tmp_path):
    script = "import pickle, sys; sys.modules['tabwright'] = None; pickle.load(sys.stdin.buffer)"
    payload = cloudpickle.dumps(Block.nearest, pickle.HIGHEST_PROTOCOL)
    subprocess.run(
        [sys.executable, "-c", script], input=payload, cwd=tmp_path, check=True
    )
