"""Best-fit bin packing of tokenized documents into training sequences.

The packing plan is computed from a histogram of piece lengths, whose size depends only on the
sequence capacity. Pieces are then assigned to slots by their rank among pieces of the same length.
This is equivalent to best-fit decreasing over the whole corpus, but keeps tasks balanced.
"""

import bisect
from collections.abc import Iterator, Mapping
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.errors import ValidationError
from tabwright.llm.expressions import restore_columns, select_id_and_text, set_aside
from tabwright.llm.joins import rank_within_key, store_with_row_keys
from tabwright.llm.vocabularies import ID_TYPE, broadcast_encoder
from tabwright.llm.words import text_slices
from tabwright.runtime.small import collect_sorted, create_local_df


class SlotRun(NamedTuple):
    """Slot assignments for pieces of one length with ranks in `[first_rank, end_rank)`.

    Consecutive sequences from `first_sequence` each hold `per_sequence` of these pieces, starting
    at `first_offset`.
    """

    slot_length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    capacity: int = 2048,
    end_id: int = 0,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each row, append `end_id`, and split into pieces of at most `capacity` tokens.

    Returns `doc_id, piece, start, length, ids`, with token IDs encoded as little-endian uint32.
    An empty text yields one piece containing only `end_id`. Rows are split independently,
    including those with null or duplicate IDs. For `by_word`, see `broadcast_encoder`.
    """
    encode = broadcast_encoder(docs.sparkSession, tokenizer_path, by_word)
    end_token_bytes = np.array([end_id], ID_TYPE).tobytes()
    bytes_per_token = ID_TYPE.itemsize

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            pieces = []
            for row_idx, token_bytes in enumerate(encode(batch["text"])):
                token_bytes += end_token_bytes
                n_tokens = len(token_bytes) // bytes_per_token
                for piece_idx, (start, end) in enumerate(
                    pairwise([*range(0, n_tokens, capacity), n_tokens])
                ):
                    payload = token_bytes[
                        start * bytes_per_token : end * bytes_per_token
                    ]
                    pieces.append((row_idx, piece_idx, start, end - start, payload))
            row_indices, piece_indices, starts, lengths, payloads = map(
                list, zip(*pieces)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "piece": pa.array(piece_indices, pa.int32()),
                    "start": starts,
                    "length": lengths,
                    "ids": payloads,
                }
            )

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return select_id_and_text(docs).mapInArrow(split_batches, schema)


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[SlotRun]:
    """Compute a best-fit decreasing packing plan from a `length: count` histogram.

    Ranges of identically packed sequences are filled in one step. Each length adds at most two
    ranges, and a range holds fewer than `sqrt(2 * capacity)` distinct lengths, so the plan size
    does not depend on the counts.
    """
    runs = []
    # (free tokens, first sequence, sequence count), fullest first. The last range is still unused.
    ranges = [(capacity, 0, sum(histogram.values()))]
    for length in sorted(histogram, reverse=True):
        n_assigned = 0
        while n_remaining := histogram[length] - n_assigned:
            free_tokens, first_seq, n_seqs = ranges.pop(
                bisect.bisect_left(ranges, (length,))
            )
            per_seq = min(free_tokens // length, n_remaining)
            n_filled = min(n_seqs, n_remaining // per_seq)
            end_rank = n_assigned + n_filled * per_seq
            runs.append(
                SlotRun(
                    length,
                    n_assigned,
                    end_rank,
                    first_seq,
                    per_seq,
                    capacity - free_tokens,
                )
            )
            n_assigned = end_rank
            bisect.insort(ranges, (free_tokens - per_seq * length, first_seq, n_filled))
            if n_filled < n_seqs:
                bisect.insort(
                    ranges, (free_tokens, first_seq + n_filled, n_seqs - n_filled)
                )
    return runs


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add `sequence_id` and `offset` to rows with `doc_id`, `piece` and `length`.

    Sequences are numbered from 0 and filled without gaps. Pieces of equal length are assigned to
    slots in an order derived from their IDs; duplicate rows each get their own slot. Raises
    `ValidationError` if a length is null or outside `[1, capacity]`, since no slot can hold it.
    """
    extra_cols = [
        name for name in pieces.columns if name not in ("doc_id", "piece", "length")
    ]
    keyed_pieces = store_with_row_keys(
        pieces.select("doc_id", "piece", "length", *set_aside(extra_cols))
    )
    length_counts = keyed_pieces.groupBy("length").count()
    histogram = dict(
        collect_sorted(length_counts, ["length"], capacity, "piece lengths")
    )
    if not all(length is not None and 1 <= length <= capacity for length in histogram):
        raise ValidationError(f"every piece must have 1 to {capacity} tokens")

    schema = ", ".join(f"{name} long" for name in SlotRun._fields)
    plan = create_local_df(pieces.sparkSession, plan_slots(histogram, capacity), schema)
    ranked = rank_within_key(
        keyed_pieces, "length", ["doc_id", "piece"], sum(histogram.values())
    )
    join_condition = F.expr(
        "length = slot_length AND rank >= first_rank AND rank < end_rank"
    )
    packed = ranked.join(F.broadcast(plan), join_condition).withColumns(
        {
            "sequence_id": F.expr(
                "first_sequence + (rank - first_rank) div per_sequence"
            ),
            "offset": F.expr(
                "first_offset + (rank - first_rank) % per_sequence * length"
            ),
        }
    )
    return restore_columns(
        packed, ["doc_id", "piece", "length", "sequence_id", "offset"], extra_cols
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into one row per sequence: `sequence_id, doc_ids, offsets, ids`."""
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("parts")
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
            F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)).alias(
                "ids"
            ),
        )
    )
