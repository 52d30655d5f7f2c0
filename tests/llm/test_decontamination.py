"""Tests for decontamination. All benchmark items and their perturbed copies are synthetic."""

import random

import numpy as np
from hypothesis import given, strategies as st

from tabwright.llm.decontamination import find_leaks, flag_contaminated, smith_waterman
from tests.llm.texts import (
    VOCABULARY,
    apply_random_edits,
    sample_words,
    with_clashing_columns,
)
from tests.support import rows

ITEM_SCHEMA = "item_id long, text string"


def best_local_alignment_score(item, passage) -> int:
    best_score, prev_row = 0, [0] * (len(passage) + 1)
    for item_word in item:
        row = [0]
        for pos, passage_word in enumerate(passage):
            diagonal = prev_row[pos] + (2 if item_word == passage_word else -1)
            row.append(max(0, diagonal, prev_row[pos + 1] - 1, row[-1] - 1))
        best_score, prev_row = max(best_score, *row), row
    return best_score


@given(
    st.lists(st.integers(0, 3), max_size=12), st.lists(st.integers(0, 3), max_size=25)
)
def test_smith_waterman_matches_reference_implementation(item, passage):
    score, start, end = smith_waterman(np.array(item), np.array(passage))
    assert (
        score
        == best_local_alignment_score(item, passage)
        == best_local_alignment_score(item, passage[start:end])
    )


def test_leaks_match_brute_force_alignment(documents, table):
    rng = random.Random(1)
    items = [sample_words(rng, rng.randrange(16, 40)) for _ in range(6)]
    texts = [sample_words(rng, rng.randrange(1, 250)) for _ in range(80)]
    for words in texts[:60]:
        item, pos = rng.choice(items), rng.randrange(len(words) + 1)
        variants = [
            item,
            item[:6],
            item[2:15],
            apply_random_edits(rng, item, len(item) // 5),
        ]
        words[pos:pos] = rng.choice(variants)
    leaks_df = find_leaks(
        documents([", ".join(words).upper() for words in texts]),
        table(ITEM_SCHEMA, [(n, " ".join(item)) for n, item in enumerate(items)]),
    )
    scores = [
        (doc_id, item_id, best_local_alignment_score(item, words) / (2 * len(item)))
        for doc_id, words in enumerate(texts)
        for item_id, item in enumerate(items)
    ]
    expected = [row for row in scores if row[2] >= min(0.5, 13 / len(items[row[1]]))]
    assert rows(leaks_df, "doc_id", "item_id", "similarity") == expected
    assert sum(similarity < 0.9 for *_, similarity in expected) > 10


def test_handles_skewed_item_and_edge_case_rows(documents, table):
    rng = random.Random(2)
    item = " ".join(sample_words(rng, 20))
    filler = " ".join(sample_words(rng, 200_000))
    items = [(2, item), (1, item), (1, item), (3, None), (4, ""), (None, "too short")]
    edge_cases = [(-1, None), (-2, ""), (-3, f"{filler} {item}"), (-4, "too short")]
    edge_cases += [(None, item), (0, item)]
    docs_df = with_clashing_columns(documents([item] * 700 + edge_cases))
    actual = rows(
        flag_contaminated(docs_df, find_leaks(docs_df, table(ITEM_SCHEMA, items)))
    )
    clean = (False, 0, None, 0.0, None, None)
    contaminated = (True, 2, 1, 1.0, 0, 20)
    assert actual == [
        (None, *contaminated),
        (-4, *clean),
        (-3, True, 2, 1, 1.0, 200_000, 200_020),
        (-2, *clean),
        (-1, *clean),
        *[(n, *contaminated) for n in range(700)],
    ]


def test_shared_passage_matches_every_item_containing_it(documents, table):
    rng = random.Random(3)
    passage = sample_words(rng, 60)
    duplicate_item = sample_words(rng, 130)
    items = [passage + sample_words(rng, 10) for _ in range(40)] + [duplicate_item] * 17
    texts = [passage] + [
        duplicate_item[start : start + 13] for start in range(0, 130, 13)
    ]
    leaks_df = find_leaks(
        documents([" ".join(words) for words in texts]),
        table(ITEM_SCHEMA, [(n, " ".join(item)) for n, item in enumerate(items)]),
    )
    expected = [(0, item_id, 60 / 70) for item_id in range(40)]
    expected += [
        (doc_id, item_id, 0.1) for doc_id in range(1, 11) for item_id in range(40, 57)
    ]
    assert rows(leaks_df, "doc_id", "item_id", "similarity") == expected


def test_detects_leak_from_single_rare_seed(documents, table):
    rng = random.Random(4)
    item = sample_words(rng, 30)
    perturbed = [
        "changed" if pos and pos % 3 == 0 else word for pos, word in enumerate(item)
    ]
    docs_df = documents([" ".join(perturbed), " ".join(sample_words(rng, 5000))])
    leaks_df = find_leaks(docs_df, table(ITEM_SCHEMA, [(0, " ".join(item))]))
    assert rows(leaks_df, "doc_id", "similarity") == [
        (0, best_local_alignment_score(item, perturbed) / 60)
    ]


def test_detects_leak_as_corpus_grows(documents, table):
    rng = random.Random(5)
    common_words = VOCABULARY[:110]
    item = common_words[:4] + VOCABULARY[200:226]
    perturbed = [
        "changed" if pos > 3 and pos % 3 == 1 else word for pos, word in enumerate(item)
    ]
    filler = " ".join(sample_words(rng, 50_000, common_words))
    for num_filler_docs in (2, 60):
        docs_df = documents([" ".join(perturbed)] + [filler] * num_filler_docs)
        assert rows(
            find_leaks(docs_df, table(ITEM_SCHEMA, [(0, " ".join(item))])), "doc_id"
        ) == [(0,)]


def test_empty_benchmark_returns_no_leaks(documents, table):
    assert find_leaks(
        documents(["one two three four five six"]), table(ITEM_SCHEMA, [])
    ).isEmpty()
