"""End-to-end corpus query tests against SQL, pure Python references or held-out labels."""

import hashlib
import re
import zlib

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from tabwright.llm import queries, sql
from tabwright.llm.vocabularies import resolve_tokenizer_path
from tests.llm.test_pii import find_plainly
from tests.support import assert_same_table, rows


@pytest.fixture(scope="module")
def texts(duck):
    result = duck("SELECT doc_id, coalesce(text, '') FROM documents ORDER BY doc_id")
    return dict(zip(*result.to_pydict().values()))


def test_exact_duplicates(spark, data_dir, duck):
    assert_same_table(
        queries.exact_duplicates(spark, data_dir), duck(sql.EXACT_DUPLICATES_SQL)
    )


def test_near_duplicates(spark, data_dir, duck):
    assert_same_table(
        queries.near_duplicates(spark, data_dir), duck(sql.NEAR_DUPLICATES_SQL)
    )


def test_toxicity_on_held_out_labels(spark, data_dir, duck, texts):
    scores = queries.toxicity_scores(spark, data_dir).orderBy("doc_id").toPandas()
    assert list(scores.held_out) == [
        zlib.crc32(str(n).encode()) % 3 == 1 for n in texts
    ]
    assert scores.score.between(0, 1).all()
    held_out = (
        scores[scores.held_out]
        .merge(duck("FROM labels").to_pandas())
        .dropna(subset="toxic")
    )
    assert held_out[held_out.predicted == 1].toxic.mean() > 0.9
    assert held_out[held_out.toxic == 1].predicted.mean() > 0.7


def test_packed_pieces(spark, data_dir, texts):
    packed = (
        queries.packed_pieces(spark, data_dir)
        .toPandas()
        .sort_values(["doc_id", "piece"])
    )
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("word_bpe_49k.json"))
    expected = []
    for doc_id, text in texts.items():
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"
        )
        pieces = enumerate(np.split(ids, range(2048, len(ids), 2048)))
        expected += [
            [doc_id, n, 2048 * n, len(piece), zlib.crc32(piece)] for n, piece in pieces
        ]
    assert packed.iloc[:, :5].to_numpy().tolist() == expected
    packed = packed.sort_values("offset")
    end_offsets = packed.groupby("sequence_id").length.cumsum()
    assert (
        end_offsets.equals(packed.offset + packed.length) and end_offsets.max() <= 2048
    )
    assert packed.sequence_id.nunique() <= 1.01 * packed.length.sum() / 2048 + 1


def test_benchmark_leaks(spark, data_dir, duck, texts):
    def normalize(text):
        return " ".join(re.findall(r"\w+", text.lower()))

    items = [
        normalize(text) for text in duck("SELECT text FROM benchmark")[0].to_pylist()
    ]
    docs = {doc_id: normalize(text) for doc_id, text in texts.items()}
    expected = [
        (doc_id, any(item in doc for item in items)) for doc_id, doc in docs.items()
    ]
    assert (
        rows(queries.benchmark_leaks(spark, data_dir), "doc_id", "contaminated")
        == expected
    )


def test_token_counts_approximate_bpe_counts(spark, data_dir, texts):
    counts = queries.token_counts(spark, data_dir).orderBy("doc_id").toPandas()
    assert list(counts.n_pre_tokens) == [
        len(text.encode().split()) for text in texts.values()
    ]
    tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=resolve_tokenizer_path("piece_bpe_32k.model")
    )
    bpe_count = sum(
        len(tokenizer.encode(" ".join(text.split()))) for text in texts.values()
    )
    assert counts.n_tokens.sum() == pytest.approx(bpe_count, rel=0.08)


def test_balanced_shards(spark, data_dir, texts):
    result = queries.balanced_shards(spark, data_dir).orderBy("doc_id").toPandas()
    contents = [text.encode() for text in texts.values()]
    assert list(result["size"]) == [len(content) + 1 for content in contents]
    assert list(result.text_crc32) == list(map(zlib.crc32, contents))
    assert result.assign(text=contents).groupby("text").shard.nunique().max() == 1
    shards = result.groupby("shard")
    assert list(shards["size"].sum()) == pytest.approx(
        [result["size"].sum() / 8] * 8, rel=0.005
    )
    assert all(sorted(shard.slot) == list(range(len(shard))) for _, shard in shards)


def test_balanced_shards_counts_tokens_in_texts_without_spaces(
    spark, documents, tmp_path
):
    # All of these texts, including the encoded junk, are synthetic.
    texts = ["some plain words.", "文字列" * 200, "QUJDZGVm0123" * 100, "", None]
    documents(texts).write.parquet(str(tmp_path / "documents.parquet"))
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("word_bpe_49k.json"))
    expected = [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]
    result = rows(queries.balanced_shards(spark, str(tmp_path)), "doc_id", "tokens")
    assert result == list(enumerate(expected))


def test_license_findings(spark, data_dir, texts):
    result = queries.license_findings(spark, data_dir).orderBy("doc_id").collect()
    for row, text in zip(result, texts.values(), strict=True):
        words = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower())
        matches = {
            start: rule.label
            for rule in queries.BASE_PHRASES
            for phrase in [rule.pattern.encode().split()]
            for start in range(len(words))
            if words[start : start + len(phrase)] == phrase
        }
        labels = sorted(set(matches.values()))
        match_bounds = min(matches, default=None), max(matches, default=None)
        assert row[1:6] == (len(words), len(matches), *match_bounds, ",".join(labels))
        assert set(labels) <= set(row.labels.split(",")) and (row.score > 0) == bool(
            row.labels
        )


def test_pii_findings(spark, data_dir, texts):
    result = queries.pii_findings(spark, data_dir).orderBy("doc_id").collect()
    for row, text in zip(result, texts.values(), strict=True):
        spans = [f"{kind}:{start}:{end}" for start, end, kind in find_plainly(text)]
        counts = [
            " ".join(spans).count(kind) for kind in ("email", "ip", "card", "phone")
        ]
        assert row[1:6] == (
            *counts,
            hashlib.sha256(",".join(spans).encode()).hexdigest(),
        )
        assert [
            s for s in row.spans.split(",") if s and not s.startswith("term")
        ] == spans
        assert bool(row.spans) == bool(spans)
