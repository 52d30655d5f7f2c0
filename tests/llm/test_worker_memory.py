"""Tests for Python worker memory usage. The documents and benchmark item are synthetic."""

import random

import pyarrow as pa
from pyspark.sql import functions as F

from tabwright.llm import decontamination, words
from tabwright.runtime.memory import BATCH_SETTING, use_small_batches
from tests.llm.texts import sample_words
from tests.support import rows


def test_large_partition_is_sent_to_python_in_small_batches(spark, table, monkeypatch):
    spark.conf.unset(BATCH_SETTING)

    def slice_with_size_check(batches):
        for batch in batches:
            if batch.nbytes > 5 << 20:
                raise MemoryError(f"a batch of {batch.nbytes} bytes")
            yield from words.text_slices([batch])

    monkeypatch.setattr(decontamination, "text_slices", slice_with_size_check)
    item = " ".join(sample_words(random.Random(1), 30))
    text = F.when(F.col("id") == 1999, item).otherwise("filler " * 1000)
    docs = spark.range(0, 2000, 1, 1).select(
        F.col("id").alias("doc_id"), text.alias("text")
    )
    leaks = decontamination.find_leaks(
        docs, table("item_id long, text string", [(7, item)])
    )
    assert rows(leaks) == [(1999, 7, 1.0, 0, 30)]


def test_text_slices_limits_size_preserves_rows_and_releases_memory(monkeypatch):
    release_calls = []
    monkeypatch.setattr(
        words, "release_freed_memory", lambda: release_calls.append(True)
    )
    batch = pa.record_batch({"text": [f"{n:999} " for n in range(5000)]})
    parts = list(words.text_slices([batch]))
    assert pa.concat_batches(parts) == batch
    assert max(part.nbytes for part in parts) < 1_100_000 and release_calls == [True]


def test_configured_batch_size_is_not_overridden(spark):
    session = spark.newSession()
    session.conf.set(BATCH_SETTING, "32m")
    use_small_batches(session)
    assert session.conf.get(BATCH_SETTING) == "32m"
