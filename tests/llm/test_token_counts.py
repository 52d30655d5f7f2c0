import random

import pyarrow as pa
import pytest
from hypothesis import given, strategies as st

from tabwright.llm import token_counts
from tabwright.llm.token_counts import (
    MICRO_NATS_PER_NAT,
    TOKEN_BITS,
    PrefixTrie,
    UnigramModel,
    count_tokens,
    build_pre_token_table,
)
from tabwright.llm.vocabularies import resolve_tokenizer_path
from tests.llm.texts import with_clashing_columns
from tests.support import rows

PIECE_LOG_PROBS = {
    "▁": -2,
    "a": -3,
    "b": -3,
    "ab": -6,
    "▁a": -4,
    "▁abb": -5,
    "bab": -7,
    "éé": -1,
}
BYTE_FALLBACK_LOG_PROB = -20


def best_segmentation_cost(text: str, pieces: dict) -> tuple[float, int]:
    """Return the minimum `(-log probability, token count)` over all segmentations."""
    if not text:
        return 0, 0
    n_bytes = len(text[0].encode())
    steps = [
        (len(piece), -score, 1)
        for piece, score in pieces.items()
        if text.startswith(piece)
    ]
    if text[0] not in pieces:
        steps.append((1, -BYTE_FALLBACK_LOG_PROB * n_bytes, n_bytes))
    suffix_costs = [
        best_segmentation_cost(text[length:], pieces) for length, _, _ in steps
    ]
    return min(
        (step[1] + cost[0], step[2] + cost[1])
        for step, cost in zip(steps, suffix_costs)
    )


@given(
    st.dictionaries(st.text("▁abé", min_size=1, max_size=4), st.integers(-9, -1)),
    st.lists(st.text("abé𝔸", min_size=1, max_size=7)),
)
def test_trie_forward_scores_match_brute_force(pieces, words):
    model = UnigramModel(pieces, BYTE_FALLBACK_LOG_PROB)
    trie = PrefixTrie(model.pieces, model.byte_cost)
    for word in words:
        micro_nats, tokens = divmod(trie.insert(word), 1 << TOKEN_BITS)
        assert (micro_nats / MICRO_NATS_PER_NAT, tokens) == best_segmentation_cost(
            f"▁{word}", pieces
        )


@given(
    st.dictionaries(st.text("▁abé\0", min_size=1, max_size=4), st.integers(-50, 2)),
    st.lists(st.text("abé\0€𝔸", min_size=1, max_size=7)),
)
def test_level_order_scores_match_brute_force(pieces, words):
    prefixed = sorted(f"▁{word}" for word in words)
    tokens, micro_nats = UnigramModel(pieces, BYTE_FALLBACK_LOG_PROB).table.best_splits(
        prefixed
    )
    assert list(zip(micro_nats / MICRO_NATS_PER_NAT, tokens)) == [
        best_segmentation_cost(word, pieces) for word in prefixed
    ]


def test_typical_words_skip_trie_insertion(monkeypatch):
    monkeypatch.setattr(PrefixTrie, "insert", None)
    rng = random.Random(2)
    words = sorted(
        "".join(rng.choices("abé", k=rng.randrange(1, 7))) for _ in range(50_000)
    )
    expected = {
        word: best_segmentation_cost(f"▁{word}", PIECE_LOG_PROBS) for word in set(words)
    }
    tokens, micro_nats = token_counts._score_pre_tokens(
        pa.array(words), UnigramModel(PIECE_LOG_PROBS, BYTE_FALLBACK_LOG_PROB)
    )
    assert list(zip(micro_nats / MICRO_NATS_PER_NAT, tokens)) == [
        expected[word] for word in words
    ]


@pytest.mark.parametrize("byte", [BYTE_FALLBACK_LOG_PROB, -(10**6), -(10**9)])
def test_scores_are_exact_for_long_or_low_probability_words(byte):
    lengths = [1, 137, 138, 150, 1021, 1022, 3000]
    words = pa.array(["x" * length for length in lengths])
    tokens, micro_nats = token_counts._score_pre_tokens(
        words, UnigramModel(PIECE_LOG_PROBS, byte)
    ).tolist()
    assert tokens == [1 + length for length in lengths]
    assert micro_nats == [
        (2 - byte * length) * MICRO_NATS_PER_NAT for length in lengths
    ]


def test_lookups_are_shared_across_slices_in_a_task(spark, monkeypatch):
    lookup_count = spark.sparkContext.accumulator(0)
    original_lookup = token_counts._look_up

    def counting_lookup(*args):
        lookup_count.add(1)
        return original_lookup(*args)

    monkeypatch.setattr(token_counts, "_look_up", counting_lookup)
    text_expr = "concat(repeat('abb ', 300000), repeat('a', int(id) + 1)) AS text"
    docs = spark.range(0, 20, 1, 1).selectExpr("id AS doc_id", text_expr)
    result = count_tokens(docs, UnigramModel(PIECE_LOG_PROBS)).collect()
    assert [(row.doc_id, row.n_tokens) for row in result] == [
        (n, 300_001 + n) for n in range(20)
    ]
    assert lookup_count.value == 2


@pytest.mark.parametrize("broadcast_words", [0, 20, 10_000])
def test_count_tokens_handles_typical_and_edge_case_rows(documents, broadcast_words):
    rng = random.Random(1)
    texts = ["".join(rng.choices("aabbé \n", k=rng.randrange(60))) for _ in range(80)]
    input_rows = [*enumerate([None, "", " \t", *texts]), (None, "ab"), (None, "ab")]
    expected = []
    for doc_id, text in input_rows[-2:] + input_rows[:-2]:
        word_costs = [
            best_segmentation_cost(f"▁{word}", PIECE_LOG_PROBS)
            for word in (text or "").split()
        ]
        cost, tokens = map(sum, zip((0, 0), *word_costs))
        expected.append((doc_id, len(word_costs), tokens, -cost))
    docs = with_clashing_columns(documents(input_rows))
    result = count_tokens(
        docs,
        UnigramModel(PIECE_LOG_PROBS, BYTE_FALLBACK_LOG_PROB),
        broadcast_words=broadcast_words,
    )
    assert rows(result) == expected


def test_pre_token_table_handles_very_long_pre_token(documents):
    result = build_pre_token_table(
        documents(["abb a abb", "a" * 100_000]), UnigramModel(PIECE_LOG_PROBS)
    )
    assert rows(result, "occurrences", "n_tokens") == [(1, 1), (1, 100_000), (2, 1)]


def test_common_words_are_single_tokens_in_pretrained_vocabulary(documents):
    model = UnigramModel.from_sentencepiece(
        resolve_tokenizer_path("piece_bpe_32k.model")
    )
    assert rows(count_tokens(documents(["the house is green"]), model), "n_tokens") == [
        (4,)
    ]
    assert count_tokens(documents([]), model).isEmpty()
