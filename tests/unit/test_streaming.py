"""Streaming tests. Each input batch is processed by a new job to simulate an application restart."""

import os
from datetime import date, datetime
from functools import partial

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tabwright.features.layout import Feature, FeatureLayout
from tabwright.models.bundle import ModelBundle, Classifier
from tabwright.models.linear import LinearModel
from tabwright.plans.loan import streams
from tabwright.runtime.folders import Folder
from tabwright.streaming.deduplication import deduplicating_job
from tabwright.streaming.jobs import create_append_job, read_file_stream
from tabwright.streaming.merged_table import MergedTable, totals_by
from tabwright.streaming.replay import replay
from tests.support import rows

APPLICATION_SCHEMA = (
    "row_id long, application_id long, sent_at timestamp_ntz, received_at timestamp_ntz,"
    " gr_appv double"
)
BUNDLE = ModelBundle(
    FeatureLayout([Feature("gr_appv", "numeric", "gr_appv", fill_value=0.0)]),
    {"model": Classifier(LinearModel(["gr_appv"], 0.0, np.array([1.0])), None, 0.5)},
)


def make_timestamp(day, second=0):
    return datetime(2025, 3, day, 0, 0, second)


@pytest.fixture
def deliver(spark, tmp_path):
    def process_batch(df, column_types, make_job):
        landing_path = str(tmp_path / "landing")
        df.write.mode("append").parquet(landing_path)
        job = make_job(
            read_file_stream(spark, landing_path, column_types),
            Folder(spark, str(tmp_path)),
        )
        job.catch_up()
        return job.result()

    return process_batch


@pytest.fixture
def deliver_applications(deliver, table):
    return lambda make_job, *records: deliver(
        table(APPLICATION_SCHEMA, records), streams.APPLICATION_TYPES, make_job
    )


def test_scores_are_appended_exactly_once(deliver_applications):
    def make_job(stream_df, folder):
        return streams.scoring_job(stream_df, BUNDLE, folder)

    deliver_applications(make_job, (1, 7, make_timestamp(2), make_timestamp(2), 3.0))
    result_df = deliver_applications(make_job, (2, 7, None, make_timestamp(9), -3.0))
    assert rows(result_df, "row_id", "label") == [(1, 1), (2, 0)]


def test_stale_version_does_not_overwrite_latest_score(deliver_applications):
    def make_job(stream_df, folder):
        return streams.latest_scores_job(stream_df, BUNDLE, folder)

    deliver_applications(
        make_job,
        (1, 7, make_timestamp(5), make_timestamp(5), 3.0),
        (2, 8, make_timestamp(1), make_timestamp(1), 3.0),
    )
    late_records = [
        (3, 7, make_timestamp(4), make_timestamp(9), -3.0),
        (4, 7, None, make_timestamp(9), -3.0),
        (5, 8, make_timestamp(1), make_timestamp(9), -3.0),
    ]
    result_df = deliver_applications(make_job, *late_records)
    assert rows(result_df, "application_id", "row_id", "label") == [
        (7, 1, 1),
        (8, 5, 0),
    ]


@pytest.mark.parametrize(
    "committed", [False, True], ids=["before commit", "after commit"]
)
def test_mid_batch_crash_does_not_double_count(
    deliver_applications, monkeypatch, committed
):
    make_job = streams.quality_monitor_job
    write_json = Folder.write_json

    def simulate_crash(*args):
        if committed:
            write_json(*args)
        raise OSError("simulated crash")

    deliver_applications(make_job, (1, 1, make_timestamp(1), make_timestamp(2), 0.0))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Folder, "write_json", simulate_crash)
        deliver_applications(
            make_job, (2, 2, make_timestamp(1), make_timestamp(2, second=1), None)
        )
    result_df = deliver_applications(make_job, (3, 3, None, make_timestamp(3), 5.0))
    assert rows(result_df, "sent_day", "n_rows", "late_rows", "approval_le_0") == [
        (date(2025, 3, 1), 2, 1, 1),
        (date(2025, 3, 3), 1, 0, 0),
    ]


def test_deduplication_state_persists_across_restarts(spark, deliver, table, tmp_path):
    def process_batch(*records):
        return deliver(
            table("id int, text string", records),
            {"id": "int", "text": "string"},
            lambda stream_df, folder: deduplicating_job(
                stream_df, "id", folder, state_partitions=3
            ),
        )

    process_batch((1, "a"), (2, None))
    result_df = process_batch(
        (3, "a"), (4, None), (5, "a "), *[(i, "a") for i in range(6, 99)]
    )
    assert rows(result_df) == [(1, "a"), (2, None), (5, "a ")]
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
    assert spark.conf.get("spark.sql.shuffle.partitions") != "3"
    assert len(list(tmp_path.glob("checkpoint/state/0/[0-9]*"))) == 3


def test_parts_are_compacted_in_tiers(spark, table, tmp_path):
    folder = Folder(spark, str(tmp_path))
    batch_df = table("key string, n long", [("a", 1), ("a", 2)])
    totals = MergedTable(folder, batch_df.schema, totals_by("key"), fan_in=2)
    for batch_id in (0, 1, 2, 2, 3, 4):
        totals.apply(batch_df, batch_id)
    assert rows(totals.read()) == [("a", 15)]
    last_commit = folder.subfolder("commits").read_json("000000000004.json")
    assert [part["tier"] for part in last_commit] == [2, 0]


def test_run_expires_only_its_own_parts_and_commits(spark, table, tmp_path):
    folder = Folder(spark, str(tmp_path))
    batch_df = table("key string, n long", [("a", 1)])
    MergedTable(folder, batch_df.schema, totals_by("key"), fan_in=2).apply(batch_df, 0)
    totals = MergedTable(
        folder, batch_df.schema, totals_by("key"), fan_in=2, kept_commits=2
    )
    for batch_id in range(1, 6):
        snapshot_df = totals.read()
        totals.apply(batch_df, batch_id)
        assert rows(snapshot_df) == [("a", batch_id)]
    commits = folder.subfolder("commits")
    assert [int(name.removesuffix(".json")) for name in commits.names()] == [0, 4, 5]
    referenced_parts = {
        part["name"] for name in commits.names() for part in commits.read_json(name)
    }
    assert set(folder.names()) == {"commits", *referenced_parts}


def test_replay_of_empty_table_returns_no_rows(spark, table, tmp_path):
    types = streams.OUTCOME_TYPES
    path = str(tmp_path / "loans")
    table(
        ", ".join(f"{name} {dtype}" for name, dtype in types.items()), []
    ).write.parquet(path)
    counts_folder, dedup_folder = (Folder(spark, str(tmp_path / name)) for name in "ab")
    make_counts_job = partial(streams.level_counts_job, folder=counts_folder)
    make_dedup_job = partial(
        deduplicating_job, key="loan_id", folder=dedup_folder, state_partitions=2
    )
    assert replay(spark, path, types, make_counts_job).isEmpty()
    assert replay(spark, path, types, make_dedup_job).isEmpty()


def test_multi_file_table_is_replayed_in_place_exactly_once(spark, table, tmp_path):
    source = tmp_path / "source"
    folder = Folder(spark, str(tmp_path / "job"))

    def append_rows(ids):
        df = table("id int, day int", [(n, n % 4) for n in ids])
        df.coalesce(1).write.parquet(str(source), mode="append", partitionBy="day")

    def make_job(stream_df):
        return create_append_job(
            stream_df.withColumn("file", F.input_file_name()), folder
        )

    def run_replay():
        return replay(spark, str(source), {"id": "bigint", "day": "bigint"}, make_job)

    append_rows(range(8))
    for age, file in enumerate(source.rglob("*.parquet")):
        os.utime(file, (0, datetime(2020 - age, 1, 1).timestamp()))
    assert rows(run_replay(), "id", "day") == [(n, n % 4) for n in range(8)]
    assert len(list(tmp_path.glob("job/checkpoint/commits/[0-9]*"))) >= 3
    append_rows([8, 9])
    result_df = run_replay()
    assert rows(result_df, "id", "day") == [(n, n % 4) for n in range(10)]
    assert all(str(source) in file for (file,) in rows(result_df, "file"))
    assert result_df.dtypes[:2] == [("id", "bigint"), ("day", "bigint")]
