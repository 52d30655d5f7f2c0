import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, strategies as st
from tokenizers import Tokenizer

from tabwright.errors import ValidationError
from tabwright.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
    plan_slots,
)
from tabwright.llm.vocabularies import ID_TYPE, resolve_tokenizer_path
from tests.llm.texts import sample_words, with_clashing_columns
from tests.support import rows

PIECE_SCHEMA = "doc_id long, piece int, length long"


def best_fit_decreasing(lengths, capacity) -> list[int]:
    """Pack pieces one at a time with best-fit decreasing and return the sorted sequence lengths."""
    seq_lengths = []
    for length in sorted(lengths, reverse=True):
        candidates = [
            seq_length for seq_length in seq_lengths if seq_length + length <= capacity
        ]
        if candidates:
            seq_lengths.remove(max(candidates))
        seq_lengths.append(max(candidates, default=0) + length)
    return sorted(seq_lengths)


@given(st.dictionaries(st.integers(1, 20), st.integers(1, 15)))
def test_plan_matches_best_fit_decreasing(histogram):
    seq_lengths = Counter()
    for run in plan_slots(histogram, 20):
        for piece_index in range(run.end_rank - run.first_rank):
            sequence_id, slot_index = divmod(piece_index, run.per_sequence)
            sequence_id += run.first_sequence
            assert (
                seq_lengths[sequence_id]
                == run.first_offset + slot_index * run.slot_length
            )
            seq_lengths[sequence_id] += run.slot_length
    assert sorted(seq_lengths) == list(range(len(seq_lengths)))
    assert sorted(seq_lengths.values()) == best_fit_decreasing(
        Counter(histogram).elements(), 20
    )


def test_plan_stays_small_for_trillions_of_pieces():
    histogram = {length: 10**12 // length for length in range(1, 2049)}
    assert len(plan_slots(histogram, 2048)) < 20_000


@pytest.mark.parametrize(
    "name, by_word", [("word_bpe_49k", True), ("byte_bpe_50k", False)]
)
def test_packed_sequences_preserve_token_ids(documents, name, by_word):
    rng = random.Random(1)
    path = resolve_tokenizer_path(f"{name}.json")
    fragments = [
        *"aB.,' \n\t1ÉßΣİ中😀́  \x00\x1c",
        "'S",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(400)]
    texts += [
        None,
        "",
        " ",
        "a " * 31,
        "a " * 32,
        " ".join(sample_words(rng, 20_000)),
        *["same"] * 300,
    ]
    pieces_df = tokenize_and_split(
        with_clashing_columns(documents(texts)), path, capacity=32, by_word=by_word
    )
    packed_df = pack_pieces(pieces_df, 32)

    sequences = dict(rows(assemble_sequences(packed_df), "sequence_id", "ids"))
    unpacked_ids = [[] for _ in texts]
    for doc_id, piece, start, length, sequence_id, offset in rows(
        packed_df, "doc_id", "piece", "start", "length", "sequence_id", "offset"
    ):
        assert start == 32 * piece == len(unpacked_ids[doc_id])
        unpacked_ids[doc_id] += list(
            np.frombuffer(sequences[sequence_id], ID_TYPE)[offset:][:length]
        )
    expected = Tokenizer.from_file(path).encode_batch(
        [t or "" for t in texts], False, False
    )
    assert unpacked_ids == [[*encoding.ids, 0] for encoding in expected]
    assert max(map(len, sequences.values())) == 32 * ID_TYPE.itemsize


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(table):
    pieces_df = table(
        f"{PIECE_SCHEMA}, rank string, offset string", [(None, 0, 4, "mine", "old")] * 3
    )
    assert rows(pack_pieces(pieces_df, 8)) == [
        (None, 0, 4, sequence_id, offset, "mine")
        for sequence_id, offset in [(0, 0), (0, 4), (1, 0)]
    ]


@pytest.mark.parametrize("length", [None, 0, 9])
def test_rejects_invalid_piece_length(table, length):
    with pytest.raises(ValidationError, match="1 to 8 tokens"):
        pack_pieces(table(PIECE_SCHEMA, [(1, 0, length)]), 8)
