"""Dictionary-encode the words in a batch of texts so that tasks only loop over distinct words."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tabwright.runtime.memory import release_freed_memory

# Processing the words of a slice takes roughly 20x the memory of its raw text.
SLICE_BYTES = 1 << 20
# An odd multiplier with evenly mixed bits: 2**64 divided by the golden ratio.
GRAM_MULTIPLIER = 0x9E3779B97F4A7C15


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded texts. Text `i` has words `vocabulary[codes[bounds[i]:bounds[i + 1]]]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for each word occurrence."""
        distinct_words = to_list(self.vocabulary.cast(pa.large_binary()))
        vocab_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct_words),
            np.uint64,
            len(distinct_words),
        )
        return vocab_hashes[self.codes]

    def owners(self) -> np.ndarray:
        """Return the text index of each word occurrence."""
        return offsets_to_segment_ids(self.bounds)

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum `values`, given per vocabulary entry, over the words of each text."""
        return np.bincount(self.owners(), values[self.codes], len(self.bounds) - 1)

    def refined(self, subwords: TokenizedTexts) -> TokenizedTexts:
        """Expand each word using `subwords`, which has one text per vocabulary entry."""
        expanded = pa.LargeListArray.from_arrays(subwords.bounds, subwords.codes).take(
            self.codes
        )
        offsets = expanded.offsets.to_numpy()[self.bounds]
        return TokenizedTexts(
            subwords.vocabulary, expanded.flatten().to_numpy(), offsets
        )

    def counts(self) -> pa.RecordBatch:
        """Count the occurrences of each distinct word."""
        occurrences = np.bincount(self.codes, minlength=len(self.vocabulary))
        return pa.record_batch(
            {"word": self.vocabulary.cast(pa.string()), "n": occurrences}
        )


def to_list(strings: pa.Array) -> list:
    """Convert an Arrow array to a list, about 10x faster than `to_pylist`."""
    return strings.to_numpy(zero_copy_only=False).tolist()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment offsets."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def text_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices of one text plus at most `SLICE_BYTES`.

    Memory freed during processing is released after the last slice.
    """
    for batch in batches:
        if batch.num_rows:
            sizes = pc.binary_length(batch["text"]).to_numpy()
            split_points = (
                np.flatnonzero(np.diff(lengths_to_offsets(sizes)[1:] // SLICE_BYTES))
                + 1
            )
            for start, end in pairwise([0, *split_points, batch.num_rows]):
                yield batch.slice(start, end - start)
    release_freed_memory()


def split_on_whitespace(texts: pa.Array) -> TokenizedTexts:
    """Split on ASCII whitespace without normalizing. Texts must be non-null."""
    return _dictionary_encode(pc.ascii_split_whitespace(texts))


def extract_lowercase_words(texts: pa.Array) -> TokenizedTexts:
    """Extract lowercased runs of Unicode letters, marks and digits. Texts must be non-null."""
    words = split_on_whitespace(texts)
    subwords = pc.split_pattern_regex(pc.utf8_lower(words.vocabulary), r"[^\pL\pM\pN]+")
    return words.refined(_dictionary_encode(subwords))


def hash_ngrams(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Return a signed 64-bit hash for each word n-gram."""
    count = max(len(word_hashes) - n + 1, 0)
    ngram_hashes = np.ones(count, np.uint64)
    for offset in range(n):
        ngram_hashes *= np.uint64(GRAM_MULTIPLIER)
        ngram_hashes += word_hashes[offset : offset + count]
    return ngram_hashes.view(np.int64)


def _dictionary_encode(token_lists: pa.ListArray) -> TokenizedTexts:
    """Dictionary-encode the direct (unsliced) output of a split, dropping empty strings."""
    tokens = token_lists.flatten()
    is_nonempty = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.filter(is_nonempty).dictionary_encode()
    offsets = lengths_to_offsets(is_nonempty)[token_lists.offsets.to_numpy()]
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), offsets)
