import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tabwright.llm import sharding
from tabwright.llm.sharding import assign_shards, pack_vectors, write_shards
from tests.llm.texts import with_clashing_columns
from tests.support import rows


def make_variable_length_texts(n: int) -> list[str]:
    rng = random.Random(1)
    texts = [
        rng.choice(["a ", "lengthier "]) * int(rng.lognormvariate(3, 1))
        for _ in range(n)
    ]
    return [f"{text}{index}" for index, text in enumerate(texts)]


def spread(totals: pd.Series) -> float:
    return (totals.max() - totals.min()) / totals.mean()


def test_pack_vectors_picks_bin_with_matching_capacity():
    capacity = np.array([[0.5, 0.9, 0.1], [0.5, 0.1, 0.9]])
    bins, residual = pack_vectors(
        np.array([[0.01, 0.0, 0.3], [0.01, 0.3, 0.0]]), capacity
    )
    assert list(bins) == [1, 0]
    assert residual == pytest.approx(np.array([[0.49, 0.6, 0.1], [0.49, 0.1, 0.6]]))


def test_shards_balance_bytes_tokens_and_rows(documents, monkeypatch, tmp_path):
    monkeypatch.setattr(sharding, "GROUPS_PER_LANE", 1000)
    assigned = assign_shards(
        documents(make_variable_length_texts(8000)), 5, keep=["text"]
    )
    write_shards(assigned, str(tmp_path / "shards"))
    shards = pd.read_parquet(tmp_path / "shards").groupby("shard", observed=True)
    assert len(shards) == 5 and shards.size().sum() == 8000
    assert spread(shards["size"].sum()) < 0.01
    assert spread(shards.tokens.sum()) < 0.03 and spread(shards.size()) < 0.03
    assert all(list(shard.slot) == list(range(len(shard))) for _, shard in shards)


def test_bytes_stay_balanced_with_skewed_group(documents):
    docs = documents([""] * 2000 + make_variable_length_texts(4000))
    assigned = assign_shards(docs, 8)
    result = assigned.toPandas()
    assert result[result.doc_id < 2000].shard.nunique() == 1
    assert spread(result.groupby("shard")["size"].sum()) < 0.02
    assert rows(assign_shards(docs.repartition(7), 8)) == rows(assigned)


def test_assign_shards_handles_edge_cases(documents):
    input_rows = [(1, None), (None, ""), (None, ""), (2, "é " * 500_000)]
    docs = with_clashing_columns(documents(input_rows))
    result = assign_shards(docs, 3, keep=["shard", "group"])
    assert rows(result, "doc_id", "size", "tokens", "shard", "group") == [
        (None, 1, 0, 1, "mine"),
        (None, 1, 0, 1, "mine"),
        (1, 1, 0, 1, "mine"),
        (2, 1_500_001, 500_000, 0, "mine"),
    ]
    assert rows(result, "shard", "slot") == [(0, 0), (1, 0), (1, 1), (1, 2)]
    custom_result = assign_shards(docs, 3, group=F.lit(None), tokens=F.lit(None))
    assert rows(custom_result, "tokens", "shard", "slot") == [
        (0, 0, slot) for slot in range(4)
    ]


def test_assign_shards_handles_empty_input(documents):
    assert assign_shards(documents([]), 8).isEmpty()
