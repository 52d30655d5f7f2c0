"""Tests for the corpus pipeline. The documents, toxic terms and benchmark item are synthetic."""

import random

import pytest

import corpus_pipeline
from tabwright.runtime.storage import materialize
from tests.llm.texts import apply_random_edits, sample_words, with_clashing_columns
from tests.support import rows


@pytest.fixture
def write_tables(table, tmp_path):
    def write(docs_df, labels, items):
        docs_df.write.parquet(str(tmp_path / "documents.parquet"))
        table("doc_id long, toxic int", labels).write.parquet(
            str(tmp_path / "labels.parquet")
        )
        table("item_id long, text string", items).write.parquet(
            str(tmp_path / "benchmark.parquet")
        )
        return str(tmp_path)

    return write


def test_each_stage_removes_only_expected_documents(spark, documents, write_tables):
    rng = random.Random(1)
    doc_words = {n: sample_words(rng, 150) for n in range(120)}
    for n in range(100, 120):
        doc_words[n].insert(70, "dolt")
    benchmark_item = sample_words(rng, 30)
    doc_words[200], doc_words[201] = [
        word.upper() for word in doc_words[1]
    ], apply_random_edits(rng, doc_words[2], 1)
    doc_words[202] = sample_words(rng, 100) + apply_random_edits(rng, benchmark_item, 2)
    input_rows = [(n, " ".join(words)) for n, words in doc_words.items()]
    input_rows += [input_rows[3], (300, None), (301, ""), (None, "no id")]
    input_rows.append((302, " ".join(sample_words(rng, 30_000))))
    docs_df = with_clashing_columns(documents(input_rows))
    labels = [(n, int(n >= 100)) for n in range(115)]
    input_dir = write_tables(docs_df, labels, [(1, " ".join(benchmark_item))])

    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    filtered_df, expected_rows = docs_df, set(rows(docs_df))
    for (_, stage), removed_ids in zip(
        filter_stages, [range(100, 120), [1, 300], [201], [202]], strict=True
    ):
        filtered_df = materialize(stage(spark, filtered_df, input_dir))
        expected_rows = {row for row in expected_rows if row[0] not in removed_ids}
        assert (
            filtered_df.columns == docs_df.columns
            and set(rows(filtered_df)) == expected_rows
        )
    assert filtered_df.count() == len(expected_rows)
    assert rows(
        pack_stage(spark, filtered_df, input_dir).filter("piece = 0"), "doc_id"
    ) == rows(filtered_df, "doc_id")


def test_empty_tables_pass_through_all_stages(spark, documents, write_tables):
    packed_df = corpus_pipeline.run(spark, write_tables(documents([]), [], []))
    assert packed_df.isEmpty() and "sequence_id" in packed_df.columns
