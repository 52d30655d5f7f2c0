import random

import pytest
from pyspark.sql import functions as F

from tabwright.llm.exact_dedup import (
    split_into_chunks,
    distinct_chunks,
    drop_exact_duplicates,
    find_exact_duplicates,
    get_chunk_ids,
    find_collision_free_id_bytes,
)
from tests.llm.texts import sample_words, with_clashing_columns
from tests.support import rows


def make_sentences(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return "".join(
        " ".join(sample_words(rng, 6)) + rng.choice([". ", "\n"]) for _ in range(n)
    )


def test_texts_can_be_reconstructed_from_chunk_ids(documents):
    texts = ["", ".", "\n\n", "𝔸é" * 300_000, "again. " * 5000, make_sentences(1, 3000)]
    docs_df = documents(texts)
    chunks_by_id = dict(distinct_chunks(docs_df).collect())
    doc_chunk_ids = rows(docs_df.select("doc_id", get_chunk_ids(F.col("text"))))
    assert ["".join(map(chunks_by_id.get, ids)) for _, ids in doc_chunk_ids] == texts


def test_insertion_changes_only_adjacent_chunks(documents):
    text = make_sentences(2, 1000)
    docs_df = documents([text, f"{text[:500]} inserted {text[500:]}"])
    (before,), (after,) = docs_df.select(split_into_chunks(F.col("text"))).collect()
    assert len(before) > 30 and len(set(before) - set(after)) <= 2


@pytest.mark.parametrize("id_bytes", [1, 16])
def test_duplicate_groups_are_exact_despite_initial_hash_collisions(
    documents, id_bytes
):
    texts = ["hot" if n % 3 == 0 else f"text {n % 700}" for n in range(1500)]
    docs_df = documents(texts)
    max_id_by_text = {text: n for n, text in enumerate(texts)}
    assert find_collision_free_id_bytes(docs_df, id_bytes) > 1
    assert rows(find_exact_duplicates(docs_df, id_bytes=id_bytes)) == [
        (n, max_id_by_text[text], texts.count(text), n == max_id_by_text[text])
        for n, text in enumerate(texts)
    ]


def test_handles_edge_case_rows(documents):
    docs_df = with_clashing_columns(
        documents(
            [(1, None), (2, ""), (3, "a"), (3, "a"), (None, "a"), (None, "b"), (3, "c")]
        )
    )
    result_df = find_exact_duplicates(docs_df, keep=["kept", "recipe"])
    assert rows(result_df) == [
        (None, None, 1, True, "mine"),
        (None, 3, 3, False, "mine"),
        (1, 2, 2, False, "mine"),
        (2, 2, 2, True, "mine"),
        (3, 3, 1, True, "mine"),
        (3, 3, 3, False, "mine"),
        (3, 3, 3, True, "mine"),
    ]


def test_dedup_ignores_only_ascii_case_and_drops_duplicate_rows(documents):
    input_rows = [(1, "Éa"), (2, "ÉA"), (3, "éa"), (4, "x"), (4, "x")]
    input_rows += [(1, "y"), (None, "y"), (None, "z")]
    deduped_df = drop_exact_duplicates(with_clashing_columns(documents(input_rows)))
    expected = [(None, "z"), (1, "y"), (2, "ÉA"), (3, "éa"), (4, "x")]
    assert rows(deduped_df) == rows(with_clashing_columns(documents(expected)))
