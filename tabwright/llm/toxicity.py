"""Toxicity classification by multiple-instance learning: a document is toxic if any sentence is.

Each sentence is scored with a logistic model over its words. Sentence scores are combined with
noisy-OR, `1 - (1 - leak) * prod(1 - sentence score)`, where the leak probability accounts for
toxicity that no known word explains. Training needs only document-level labels, and the sentence
scores then locate the toxic content. A single toxic sentence is not diluted in a long document,
and length alone does not make a document toxic.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.llm.expressions import document_id, document_text, select_id_and_text
from tabwright.llm.joins import broadcast_if_small
from tabwright.llm.words import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    extract_lowercase_words,
    text_slices,
)
from tabwright.runtime.arrays import to_lists
from tabwright.runtime.memory import use_small_batches
from tabwright.runtime.storage import materialize

# Intercept of the sentence logit, before word weights are added.
SENTENCE_BIAS = -8.0
LEAK_RANGE = (1e-4, 0.5)
# A word gets a toxic prior when the lower confidence bound on its toxicity rate exceeds this.
MIN_CREDIBLE_RATE = 0.5
FIT_STEPS = 400
BAG_SCHEMA = "wording long, toxic boolean, sentences array<long>, words array<long>"


class Sentences(NamedTuple):
    """Texts split into sentences. Text `i` is `texts[bounds[i]:bounds[i + 1]]` concatenated."""

    texts: pa.Array
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Sentences:
        """Split texts after each newline and after each space that follows `.`, `!` or `?`."""
        texts = pa.concat_arrays([texts.cast(pa.large_string())])
        text_offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
        buffer = texts.buffers()[2]
        data = np.frombuffer(buffer, np.uint8, text_offsets[-1])
        is_sentence_end = data == ord("\n")
        is_terminator = (data == ord(".")) | (data == ord("!")) | (data == ord("?"))
        is_sentence_end[1:] |= is_terminator[:-1] & (data[1:] == ord(" "))
        offsets = np.union1d(text_offsets, np.flatnonzero(is_sentence_end) + 1)
        sentences = pa.LargeStringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), buffer
        )
        return cls(sentences, offsets.searchsorted(text_offsets))

    def containing(self, lexicon: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (sentence index, `lexicon` index) matches, sorted by sentence."""
        words = extract_lowercase_words(self.texts)
        word_ids = (
            pc.index_in(words.vocabulary, lexicon).fill_null(-1).to_numpy()[words.codes]
        )
        width = max(len(lexicon), 1)
        return np.divmod(
            np.unique((words.owners() * width + word_ids)[word_ids >= 0]), width
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Noisy-OR model in which each lowercase word adds its weight to its sentence's logit."""

    weights: dict[str, float]
    leak: float

    def score(self, text: Column) -> Column:
        """Return the probability that a text is toxic, or `leak` if it has no known words."""

        @F.arrow_udf("double")
        def noisy_or(texts: pa.Array) -> pa.Array:
            scores = [np.empty(0)]
            for batch in text_slices([pa.record_batch({"text": texts})]):
                sentences = Sentences.of(batch["text"])
                log_p_clean = -np.logaddexp(0, self._logits(sentences))
                total = np.bincount(
                    offsets_to_segment_ids(sentences.bounds),
                    log_p_clean,
                    batch.num_rows,
                )
                scores.append(1 - (1 - self.leak) * np.exp(total))
            return pa.array(np.concatenate(scores))

        return noisy_or(F.coalesce(text, F.lit("")))

    def offending_sentences(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return `doc_id, start, end, sentence, score` for sentences scoring at least `threshold`.

        Offsets are in code points, and `end` is exclusive.
        """

        def find_toxic_sentences(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in text_slices(batches):
                sentences = Sentences.of(batch["text"])
                scores = _sigmoid(self._logits(sentences))
                toxic_indices = np.flatnonzero(scores >= threshold)
                row_indices = offsets_to_segment_ids(sentences.bounds)[toxic_indices]
                offsets = lengths_to_offsets(pc.utf8_length(sentences.texts).to_numpy())
                doc_starts = offsets[sentences.bounds[row_indices]]
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].take(row_indices),
                        "start": offsets[toxic_indices] - doc_starts,
                        "end": offsets[toxic_indices + 1] - doc_starts,
                        "sentence": sentences.texts.take(toxic_indices).cast(
                            pa.string()
                        ),
                        "score": scores[toxic_indices],
                    }
                )

        schema = "doc_id long, start long, end long, sentence string, score double"
        return select_id_and_text(docs).mapInArrow(find_toxic_sentences, schema)

    def _logits(self, sentences: Sentences) -> np.ndarray:
        sentence_ids, word_ids = sentences.containing(
            pa.array(self.weights, pa.large_string())
        )
        weights = np.array(list(self.weights.values()), float)
        sums = np.bincount(sentence_ids, weights[word_ids], len(sentences.texts))
        return np.where(sums > 0, SENTENCE_BIAS + sums, -np.inf)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_documents: int = 100_000,
    penalty: float = 0.3,
) -> ToxicityModel:
    """Fit a model on the documents that have a `doc_id, toxic` (0 or 1) row in `labels`.

    Candidate words are those significantly more frequent in toxic documents. Weights are fitted
    on a hash-based sample of at most `max_documents` texts; `penalty` prunes words that merely
    co-occur with toxic ones. Duplicate texts count once, null labels and ids are ignored, and
    conflicting labels resolve to toxic. Without toxic examples, no text is classified as toxic.
    """
    use_small_batches(docs.sparkSession)
    doc_labels = materialize(
        labels.filter(F.col("toxic").isNotNull())
        .groupBy(document_id())
        .agg(F.bool_or(F.col("toxic").cast("boolean")).alias("toxic"))
    )
    labelled_docs = select_id_and_text(docs).join(
        broadcast_if_small(doc_labels), "doc_id"
    )
    examples = labelled_docs.select("toxic", "text")
    base_rate = doc_labels.agg(F.avg(F.col("toxic").cast("int"))).first()[0] or 0.0
    candidates = _select_candidate_words(examples, base_rate)
    bags = _sample_bags(examples, candidates["word"].combine_chunks(), max_documents)
    weights, leak = _fit_noisy_or(bags, candidates["rate"].to_numpy(), penalty)
    word_weights = zip(candidates["word"].to_pylist(), weights.tolist())
    return ToxicityModel(
        {word: weight for word, weight in word_weights if weight > 0}, leak
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id, score` for every input row, including those with null or duplicate ids."""
    use_small_batches(docs.sparkSession)
    return docs.select(document_id(), model.score(document_text()).alias("score"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Keep rows whose text scores below `threshold`. Each row is scored independently."""
    use_small_batches(docs.sparkSession)
    return docs.filter(model.score(document_text()) < threshold)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _select_candidate_words(examples: DataFrame, base_rate: float) -> pa.Table:
    """Return words whose `rate`, a lower bound on their toxic document rate, exceeds `base_rate`.

    For each word, toxic documents are deduplicated by the word preceding its first occurrence.
    Otherwise a few near-duplicates would make every rare word they share look toxic.
    """

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words = extract_lowercase_words(batch["text"])
            rows = words.owners()
            vocabulary = words.vocabulary.cast(pa.string())
            _, first_pos = np.unique(
                rows * len(vocabulary) + words.codes, return_index=True
            )
            is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[rows[first_pos]]
            toxic_pos = first_pos[is_toxic]
            prev_hashes = words.hashes().view(np.int64)[toxic_pos - 1] * (
                toxic_pos > words.bounds[rows[toxic_pos]]
            )
            clean_codes, n_clean = np.unique(
                words.codes[first_pos[~is_toxic]], return_counts=True
            )
            yield pa.record_batch(
                {
                    "word": vocabulary.take(
                        np.concatenate([words.codes[toxic_pos], clean_codes])
                    ),
                    "before": pa.concat_arrays(
                        [pa.array(prev_hashes), pa.nulls(len(clean_codes), "int64")]
                    ),
                    "clean": np.concatenate([np.zeros_like(toxic_pos), n_clean]),
                }
            )

    # Lower bound of the Wilson score interval with z = 2.
    error = "sqrt(toxic * clean / (toxic + clean) + 1)"
    rate = F.expr(f"(toxic + 2 - 2 * {error}) / (toxic + clean + 4)")
    return (
        examples.mapInArrow(count_words, "word string, before long, clean long")
        .groupBy("word")
        .agg(F.count_distinct("before").alias("toxic"), F.sum("clean").alias("clean"))
        .filter((F.col("toxic") > 1) & (rate > base_rate))
        .select("word", rate.alias("rate"))
        .orderBy(F.desc("rate"), "word")
        .toArrow()
    )


def _sample_bags(examples: DataFrame, lexicon: pa.Array, limit: int) -> pa.Table:
    """Sample up to `limit` bags, each a text's label and its (sentence, lexicon word) matches."""

    def build_bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            sentences = Sentences.of(batch["text"])
            sentence_ids, word_ids = sentences.containing(lexicon)
            lengths = np.diff(sentence_ids.searchsorted(sentences.bounds))
            local_sentence_ids = sentence_ids - np.repeat(
                sentences.bounds[:-1], lengths
            )
            yield (
                batch.select(["wording", "toxic"])
                .append_column(
                    "sentences", to_lists(pa.array(local_sentence_ids), lengths)
                )
                .append_column("words", to_lists(pa.array(word_ids), lengths))
            )

    raw_bags = examples.withColumn("wording", F.xxhash64("text")).mapInArrow(
        build_bags, BAG_SCHEMA
    )
    bags = materialize(raw_bags.distinct())
    # Downsample first so that each task does not send up to `limit` rows.
    in_sample = F.col("wording") / 2.0**64 + 0.5 <= 2 * limit / max(bags.count(), 1)
    return bags.filter(in_sample).orderBy("wording", "toxic").limit(limit).toArrow()


def _fit_noisy_or(
    bags: pa.Table, rates: np.ndarray, penalty: float
) -> tuple[np.ndarray, float]:
    """Fit word weights and the leak by maximising the penalised likelihood with Rprop."""
    is_toxic = bags["toxic"].to_numpy()
    word_ids = pc.list_flatten(bags["words"]).to_numpy()
    entry_bag_ids = offsets_to_segment_ids(
        lengths_to_offsets(pc.list_value_length(bags["words"]).to_numpy())
    )
    keys = (entry_bag_ids << 32) + pc.list_flatten(bags["sentences"]).to_numpy()
    keys, sentence_ids = np.unique(keys, return_inverse=True)
    bag_ids = keys >> 32

    # Without this prior, a word that only co-occurs with other toxic words would be dropped.
    prior_weights = np.where(
        rates > MIN_CREDIBLE_RATE, np.log((3 + rates) / (1 - rates)) - SENTENCE_BIAS, 0
    )
    weights = np.log(rates / (1 - rates)) - SENTENCE_BIAS
    leak = 0.01
    step_sizes = np.full(len(rates), 0.05)
    prev_direction = np.zeros(len(rates))
    for _ in range(FIT_STEPS):
        logits = SENTENCE_BIAS + np.bincount(
            sentence_ids, weights[word_ids], len(bag_ids)
        )
        hazard = np.bincount(
            bag_ids, np.logaddexp(0, logits), len(is_toxic)
        ) - np.log1p(-leak)
        label_prob_ratio = is_toxic / -np.expm1(-hazard)
        logit_grad = (label_prob_ratio - 1)[bag_ids] * _sigmoid(logits)
        prior_grad = penalty * np.where(weights < prior_weights, 1, -1)
        direction = np.sign(
            np.bincount(word_ids, logit_grad[sentence_ids], len(rates)) + prior_grad
        )
        step_sizes = np.minimum(
            step_sizes * np.where(direction == prev_direction, 1.2, 0.5), 0.2
        )
        weights = np.maximum(weights + step_sizes * direction, 0)
        prev_direction = direction
        leak = float(
            np.clip(leak * label_prob_ratio.sum() / max(len(is_toxic), 1), *LEAK_RANGE)
        )
    return weights, leak
