"""Count tokens under a unigram language model, memoizing Viterbi scores in a prefix trie.

A pre-token is a whitespace-delimited string. Its tokens are the pieces of its most probable
segmentation. The forward score of a prefix does not depend on what follows, so pre-tokens are
inserted into a trie that computes it once per node; the terminal node holds the token count.

Spark deduplicates and sorts the corpus's pre-tokens, so that those with common prefixes share a
trie. The most frequent are then broadcast as a size-limited lookup table. Rarer ones are scored in
a task-local trie, which avoids shuffling all their occurrences.

Tries are built one level at a time. Only very long pre-tokens are inserted node by node.
"""

import math
from collections.abc import Iterator, Mapping
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.llm.expressions import select_id_and_text
from tabwright.llm.trie_levels import PieceTable
from tabwright.llm.words import (
    lengths_to_offsets,
    split_on_whitespace,
    text_slices,
    to_list,
)
from tabwright.runtime.parallel import get_shuffle_partitions
from tabwright.runtime.storage import materialize

WORD_START = "▁"
BROADCAST_WORDS = 500_000
BROADCAST_WORD_BYTES = 32
# Each lookup rehashes the entire broadcast table, so batch several slices per lookup.
SLICES_PER_LOOKUP = 16
BYTES_PER_TRIE = 1 << 18
# A path's cost is packed into one integer: the token count in the low TOKEN_BITS bits, and
# micro-nats in the high bits. This keeps sums exact and breaks ties in favour of fewer tokens.
TOKEN_BITS = 32
MICRO_NATS_PER_NAT = 1_000_000
NO_PIECE_COST = 1 << 100


class UnigramModel:
    """Unigram model with byte fallback: an out-of-vocabulary character costs one token per byte."""

    def __init__(
        self,
        log_probabilities: Mapping[str, float],
        byte_log_probability: float = -20.0,
    ):
        self.byte_cost = _encode_cost(byte_log_probability)
        # Vocabulary trie: character -> [children, cost of the piece ending at this node].
        self.pieces = {}
        for piece, log_probability in log_probabilities.items():
            node = [self.pieces]
            for character in piece:
                node = node[0].setdefault(character, [{}, NO_PIECE_COST])
            node[1] = _encode_cost(log_probability)
        self.table = PieceTable(
            {
                piece: _encode_cost(value) >> TOKEN_BITS
                for piece, value in log_probabilities.items()
            },
            self.byte_cost >> TOKEN_BITS,
        )

    @classmethod
    def from_sentencepiece(cls, path: str) -> "UnigramModel":
        """Load the vocabulary and scores from a SentencePiece model file.

        BPE models store ranks as scores. These are converted to probabilities with Zipf's law, so
        counts reflect a unigram model over the BPE vocabulary and can differ from BPE token counts.
        """
        processor = sentencepiece.SentencePieceProcessor(model_file=path)
        scores = {
            processor.id_to_piece(i): processor.get_score(i)
            for i in range(len(processor))
            if not (
                processor.is_control(i)
                or processor.is_unknown(i)
                or processor.is_byte(i)
            )
        }
        if all(score.is_integer() for score in scores.values()):
            harmonic_sum = sum(1 / rank for rank in range(1, len(scores) + 1))
            ranked = enumerate(sorted(scores, key=scores.get, reverse=True), start=1)
            scores = {piece: -math.log(rank * harmonic_sum) for rank, piece in ranked}
        return cls(scores)


class PrefixTrie:
    """Character trie of pre-tokens. Each node is `(children, cost, partial_matches)`.

    `cost` is the forward score of the node's prefix. A partial match is a piece that may end at a
    later character, stored as its continuations and the cost of the prefix at which it started.
    """

    def __init__(self, pieces: dict, byte_cost: int):
        self._pieces, self._byte_cost = pieces, byte_cost
        self._root = self._grow(({}, 0, [(pieces, 0)]), WORD_START)

    def insert(self, pre_token: str) -> int:
        """Insert a pre-token and return the cost at its terminal node."""
        node = self._root
        for character in pre_token:
            node = node[0].get(character) or self._grow(node, character)
        return node[1]

    def _grow(self, parent: tuple, character: str) -> tuple:
        children, parent_cost, parent_matches = parent
        best_cost = NO_PIECE_COST
        partial_matches = []
        piece_node = None
        for continuations, cost_at_start in parent_matches:
            if piece_node := continuations.get(character):
                if (cost := cost_at_start + piece_node[1]) < best_cost:
                    best_cost = cost
                if piece_node[0]:
                    partial_matches.append((piece_node[0], cost_at_start))
        # The last lookup was for the character alone; allow byte fallback if it is not a piece.
        if piece_node is None or piece_node[1] == NO_PIECE_COST:
            best_cost = min(
                best_cost, parent_cost + self._byte_cost * len(character.encode())
            )
        partial_matches.append((self._pieces, best_cost))
        children[character] = node = ({}, best_cost, partial_matches)
        return node


def build_pre_token_table(docs: DataFrame, model: UnigramModel) -> DataFrame:
    """Segment each distinct pre-token and return `word, occurrences, n_tokens, micro_nats`."""
    return _with_best_segmentations(materialize(_distinct_pre_tokens(docs)), model)


def count_tokens(
    docs: DataFrame, model: UnigramModel, *, broadcast_words: int = BROADCAST_WORDS
) -> DataFrame:
    """Return `doc_id, n_pre_tokens, n_tokens, log_probability` for each input row.

    Ties between equally probable segmentations go to the one with fewer tokens. A text without
    pre-tokens yields zeros. Rows are counted independently, even if their ids are null or
    duplicated. `broadcast_words` limits the broadcast table's size and does not affect the result.
    """
    is_candidate = (F.col("occurrences") > 1) & (
        F.octet_length("word") <= BROADCAST_WORD_BYTES
    )
    candidates = materialize(_distinct_pre_tokens(docs).filter(is_candidate))
    lookup = _with_best_segmentations(
        _select_most_frequent(candidates, broadcast_words), model
    ).toArrow()
    terminals = np.array(
        [lookup["n_tokens"].to_numpy(), lookup["micro_nats"].to_numpy()]
    )
    broadcast_lookup = docs.sparkSession.sparkContext.broadcast(
        (lookup["word"].combine_chunks(), terminals, model)
    )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (
            (batch["doc_id"], split_on_whitespace(batch["text"]))
            for batch in text_slices(batches)
        )
        while chunk := list(islice(slices, SLICES_PER_LOOKUP)):
            scores = _look_up(
                [words.vocabulary for _, words in chunk], *broadcast_lookup.value
            )
            for (doc_ids, words), (n_tokens, micro_nats) in zip(chunk, scores):
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids,
                        "n_pre_tokens": np.diff(words.bounds),
                        "n_tokens": words.totals(n_tokens).astype(np.int64),
                        "log_probability": words.totals(-micro_nats)
                        / MICRO_NATS_PER_NAT,
                    }
                )

    schema = "doc_id long, n_pre_tokens long, n_tokens long, log_probability double"
    return select_id_and_text(docs).mapInArrow(count_partition, schema)


def _distinct_pre_tokens(docs: DataFrame) -> DataFrame:
    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            yield split_on_whitespace(batch["text"]).counts()

    partial_counts = (
        select_id_and_text(docs)
        .select("text")
        .mapInArrow(count_words, "word string, n long")
    )
    return partial_counts.groupBy("word").agg(F.sum("n").alias("occurrences"))


def _with_best_segmentations(pre_tokens: DataFrame, model: UnigramModel) -> DataFrame:
    """Sort materialized pre-tokens and add the token count and cost of each best segmentation."""
    broadcast_model = pre_tokens.sparkSession.sparkContext.broadcast(model)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_tokens, micro_nats = map(
                pa.array, _score_pre_tokens(batch["word"], broadcast_model.value)
            )
            yield batch.append_column("n_tokens", n_tokens).append_column(
                "micro_nats", micro_nats
            )

    partitioned = pre_tokens.repartitionByRange(
        get_shuffle_partitions(pre_tokens.sparkSession), "word"
    )
    return partitioned.sortWithinPartitions("word").mapInArrow(
        score_partition, "word string, occurrences long, n_tokens long, micro_nats long"
    )


def _encode_cost(log_probability: float) -> int:
    return (round(-log_probability * MICRO_NATS_PER_NAT) << TOKEN_BITS) + 1


def _look_up(
    vocabularies: list[pa.Array],
    known_words: pa.Array,
    terminals: np.ndarray,
    model: UnigramModel,
) -> list[np.ndarray]:
    """Return the `_score_pre_tokens` result for each vocabulary.

    Known words use the precomputed scores in `terminals`. The rest are deduplicated across
    vocabularies and scored once.
    """
    words = pa.concat_arrays(vocabularies)
    indices = pc.index_in(words, known_words).fill_null(-1).to_numpy()
    is_rare = indices < 0
    scores = np.empty((2, len(indices)), np.int64)
    scores[:, ~is_rare] = terminals[:, indices[~is_rare]]
    rare_words = words.filter(is_rare).dictionary_encode()
    order = pc.sort_indices(rare_words.dictionary).to_numpy()
    rare_scores = np.empty((2, len(order)), np.int64)
    rare_scores[:, order] = _score_pre_tokens(rare_words.dictionary.take(order), model)
    scores[:, is_rare] = rare_scores[:, rare_words.indices.to_numpy()]
    return np.split(
        scores, lengths_to_offsets([len(vocab) for vocab in vocabularies])[1:-1], axis=1
    )


def _score_pre_tokens(sorted_words: pa.Array, model: UnigramModel) -> np.ndarray:
    """Return a `(2, n)` array of each pre-token's token count and cost in micro-nats."""
    byte_lengths = pc.binary_length(sorted_words).to_numpy() + len(WORD_START.encode())
    scores = np.empty((2, len(byte_lengths)), np.int64)
    split_points = (
        np.flatnonzero(np.diff(lengths_to_offsets(byte_lengths)[1:] // BYTES_PER_TRIE))
        + 1
    )
    for indices in np.split(np.arange(len(byte_lengths)), split_points):
        is_long = byte_lengths[indices] > model.table.max_bytes
        short_words = [
            WORD_START + word for word in to_list(sorted_words.take(indices[~is_long]))
        ]
        scores[:, indices[~is_long]] = model.table.best_splits(short_words)
        trie = PrefixTrie(model.pieces, model.byte_cost)
        for index in indices[is_long]:
            micro_nats, n_tokens = divmod(
                trie.insert(sorted_words[index].as_py()), 1 << TOKEN_BITS
            )
            scores[:, index] = n_tokens, micro_nats
    return scores


def _select_most_frequent(table: DataFrame, limit: int) -> DataFrame:
    """Filter by the lowest power-of-two `occurrences` cutoff that leaves at most `limit` rows."""
    bit_length = F.length(F.bin("occurrences"))
    cumulative_count = 0
    for bits, n_words in sorted(
        table.groupBy(bit_length).count().collect(), reverse=True
    ):
        cumulative_count += n_words
        if cumulative_count > limit:
            return table.filter(bit_length > bits)
    return table
