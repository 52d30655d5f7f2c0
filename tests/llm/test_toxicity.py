"""Tests for toxicity scoring. All documents and insults are synthetic."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, strategies as st

from tabwright.llm.toxicity import (
    Sentences,
    ToxicityModel,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from tests.llm.texts import sample_words, with_clashing_columns
from tests.support import rows

INSULTS = ["dolt", "nitwit", "dünce"]
LABEL_SCHEMA = "doc_id long, toxic int"


def test_learns_to_locate_toxic_sentences_from_document_labels(documents, table):
    rng, texts, expected = random.Random(1), [], {}
    for doc_id in range(600):
        sentences = [sample_words(rng, 8) for _ in range(rng.randrange(1, 12))]
        if doc_id % 5 == 0:
            toxic_sentence = rng.choice(sentences)
            toxic_sentence.insert(3, rng.choice(INSULTS).upper())
            expected[doc_id] = " ".join(toxic_sentence) + ". "
        texts.append("".join(" ".join(sentence) + ". " for sentence in sentences))
    docs = with_clashing_columns(documents(texts))
    labels = [(n, int(n in expected)) for n in range(400)]
    labels += [(None, 1), (401, None), (0, 0), (1, 0)]
    model = fit_toxicity(docs, table(LABEL_SCHEMA, labels), max_documents=300)

    assert {n for n, score in rows(score_toxicity(docs, model)) if score >= 0.7} == set(
        expected
    )
    spans = rows(model.offending_sentences(docs), "doc_id", "start", "end", "sentence")
    assert {n: sentence for n, _, _, sentence in spans} == expected
    assert all(texts[n][start:end] == sentence for n, start, end, sentence in spans)


def test_benign_words_in_toxic_near_duplicates_get_no_weight(documents, table):
    rng = random.Random(2)
    toxic = [" ".join([*sample_words(rng, 9), "dolt"]) for _ in range(30)]
    toxic += [f"the harmless dolt wrote {n}" for n in range(30)]
    texts = toxic + [" ".join(sample_words(rng, 10)) for _ in range(300)]
    labels = [(n, int(n < len(toxic))) for n in range(len(texts))]
    weights = fit_toxicity(documents(texts), table(LABEL_SCHEMA, labels)).weights
    assert "dolt" in weights and "harmless" not in weights


def test_learns_thousands_of_distinct_toxic_terms(documents, table):
    prefixes = ["you", "that", "what", "some", "one", "this"]
    toxic = [f"{prefix} dolt{n}" for n in range(2500) for prefix in prefixes]
    texts = toxic + [f"{prefix} friend{n}" for n in range(5000) for prefix in prefixes]
    docs = documents(texts)
    labels = table(LABEL_SCHEMA, [(n, int(n < len(toxic))) for n in range(len(texts))])
    non_toxic_ids = rows(drop_toxic(docs, fit_toxicity(docs, labels)), "doc_id")
    assert non_toxic_ids == [(n,) for n in range(len(toxic), len(texts))]


def test_scores_use_noisy_or_and_default_to_leak_probability(documents):
    model = ToxicityModel({"dolt": 8.0}, leak=0.2)
    texts = [None, "", "...", "fine. " * 200_000, "Dolt, dolt!", "Dolt! Fine.\ndolt"]
    docs = with_clashing_columns(documents([*texts, (None, "dolt"), (None, "dolt")]))
    scores = [score for _, score in rows(score_toxicity(docs, model))]
    assert scores == pytest.approx([0.6, 0.6, 0.2, 0.2, 0.2, 0.2, 0.6, 0.8])
    assert rows(drop_toxic(docs, model)) == rows(docs.filter("NOT doc_id <=> 5"))


@pytest.mark.parametrize("texts", [[], [None, ""], ["some words"]])
def test_flags_nothing_without_toxic_training_examples(documents, table, texts):
    docs = documents(texts)
    model = fit_toxicity(docs, table(LABEL_SCHEMA, [(0, 0)]))
    assert [score < 0.01 for _, score in rows(score_toxicity(docs, model))] == [
        True
    ] * len(texts)
    assert model.offending_sentences(docs).isEmpty()


@given(st.lists(st.text("aé.!? \n"), min_size=2))
def test_sentence_splitting_is_lossless(texts):
    sentences = Sentences.of(pa.array(texts)[1:])
    segments = sentences.texts.to_pylist()
    bounds = sentences.bounds
    assert [
        "".join(segments[start:end]) for start, end in zip(bounds, bounds[1:])
    ] == texts[1:]
