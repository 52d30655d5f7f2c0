"""Locate public tokenizer files and use them to encode text in Spark tasks."""

import os
from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tabwright.errors import MissingInputError
from tabwright.llm.words import (
    TokenizedTexts,
    split_on_whitespace,
    text_slices,
    to_list,
)
from tabwright.runtime.memory import use_small_batches

ID_TYPE = np.dtype("<u4")
# Limits for each Python worker's cache of token ids by word.
MAX_CACHED_WORDS = 500_000
MAX_CACHED_WORD_LENGTH = 32
WORDS_PER_CALL = 128


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to `$TOKENIZER_DIR`.

    Only the driver reads the file; its contents are shipped to executors with the job.
    """
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if folder is None:
        raise MissingInputError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(folder, name)


def broadcast_encoder(
    spark: SparkSession, path: str, by_word: bool = False
) -> Callable[[pa.Array], list[bytes]]:
    """Broadcast a tokenizer and return a function that encodes texts to ids packed as `ID_TYPE`.

    Set `by_word` for a BPE tokenizer that lowercases, drops whitespace and marks the end of every
    run of letters. Each distinct word is then encoded once, which is several times faster.
    """
    use_small_batches(spark)
    tokenizer = Tokenizer.from_file(path)
    is_word_end = np.zeros(tokenizer.get_vocab_size(), bool)
    if by_word:
        suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        if not suffix:
            raise ValueError(f"{path} does not mark the ends of words")
        for token, token_id in tokenizer.get_vocab().items():
            is_word_end[token_id] = token.endswith(suffix)
    # Workers reuse broadcast values across tasks, so the word cache persists too.
    broadcast_state = spark.sparkContext.broadcast((tokenizer, is_word_end, {}))

    def encode(texts: pa.Array) -> list[bytes]:
        # Spark already runs a task on every core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        if by_word:
            return _encode_by_word(texts, *broadcast_state.value)
        return [
            _encode_text(text, broadcast_state.value[0]).tobytes()
            for text in to_list(texts)
        ]

    return encode


def encoded_length(
    spark: SparkSession, text: Column, path: str, by_word: bool = False
) -> Column:
    """Return the token count of `text`, or 0 for null. See `broadcast_encoder` for `by_word`."""
    encode = broadcast_encoder(spark, path, by_word)

    @F.arrow_udf("long")
    def count_tokens(texts: pa.Array) -> pa.Array:
        batches = text_slices([pa.record_batch({"text": texts})])
        byte_lengths = [len(ids) for batch in batches for ids in encode(batch["text"])]
        return pa.array(np.array(byte_lengths, np.int64) // ID_TYPE.itemsize)

    return count_tokens(F.coalesce(text, F.lit("")))


def _encode_text(text: str, tokenizer: Tokenizer) -> np.ndarray:
    return np.array(
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, ID_TYPE
    )


def _normalize_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on whitespace and normalize words made of Latin-1 letters.

    Their ASCII letters are lowercased, and a trailing period or comma becomes a separate word.
    """
    words = split_on_whitespace(texts)
    is_latin_word = pc.match_substring_regex(
        words.vocabulary, "^[A-Za-zÀ-ÖØ-öø-ÿ]+[.,]?$"
    )
    normalized = pc.ascii_lower(words.vocabulary)
    for punctuation in ".,":
        normalized = pc.replace_substring(normalized, punctuation, f" {punctuation}")
    return words.refined(
        split_on_whitespace(pc.if_else(is_latin_word, normalized, words.vocabulary))
    )


def _encode_by_word(
    texts: pa.Array,
    tokenizer: Tokenizer,
    is_word_end: np.ndarray,
    cache: dict[str, bytes],
) -> list[bytes]:
    words = _normalize_words(texts)
    vocabulary = to_list(words.vocabulary)
    encoded = list(map(cache.get, vocabulary))
    cache_misses = [i for i, ids in enumerate(encoded) if ids is None]

    alphabetic_misses = [i for i in cache_misses if vocabulary[i].isalpha()]
    for batch_start in range(0, len(alphabetic_misses), WORDS_PER_CALL):
        indices = alphabetic_misses[batch_start : batch_start + WORDS_PER_CALL]
        ids = _encode_text(" ".join([vocabulary[i] for i in indices]), tokenizer)
        end_offsets = (np.flatnonzero(is_word_end[ids]) + 1) * ID_TYPE.itemsize
        # Every word has at least one end-of-word token, so equal counts imply exactly one each.
        if len(end_offsets) == len(indices):
            packed = ids.tobytes()
            for i, (start, end) in zip(indices, pairwise([0, *end_offsets.tolist()])):
                encoded[i] = packed[start:end]

    for i in cache_misses:
        if encoded[i] is None:
            encoded[i] = _encode_text(vocabulary[i], tokenizer).tobytes()
    for i in cache_misses[: MAX_CACHED_WORDS - len(cache)]:
        if len(vocabulary[i]) <= MAX_CACHED_WORD_LENGTH:
            cache[vocabulary[i]] = encoded[i]

    ids_per_word = pa.array(encoded, pa.large_binary()).take(words.codes)
    ids_per_text = pa.LargeListArray.from_arrays(words.bounds, ids_per_word)
    return to_list(pc.binary_join(ids_per_text, pa.scalar(b"", pa.large_binary())))
