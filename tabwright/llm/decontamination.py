"""Benchmark decontamination using seed-and-extend alignment.

The rare word n-grams of each test item serve as seeds. Corpus passages are joined to items on these
seeds. When two seeds match, or one very rare seed does, word-level Smith-Waterman alignment scores
how much of the item is present. Case, punctuation and whitespace are ignored, and substitutions,
insertions and deletions only lower the score, so edited copies are also detected.

Neither input is collected or broadcast. Only bounded-size bitmap filters of the seeds are
broadcast, so that passages without seeds are dropped before the shuffle.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabwright.llm.expressions import document_id, select_id_and_text
from tabwright.llm.joins import salted_join, store_with_row_keys, exclude_doc_ids
from tabwright.llm.words import (
    lengths_to_offsets,
    hash_ngrams,
    offsets_to_segment_ids,
    extract_lowercase_words,
    concat_ranges,
    text_slices,
    to_list,
)
from tabwright.runtime.arrays import to_lists
from tabwright.runtime.memory import use_small_batches
from tabwright.runtime.parallel import get_shuffle_partitions
from tabwright.runtime.storage import materialize

MATCH, MISMATCH, GAP = 2, -1, -1
# An n-gram is rare if its word frequencies predict less than one occurrence in the corpus, or a
# probability below this threshold. Its observed count in documents or items is not used, because
# widely copied items and passages shared by many items must keep their seeds.
RARE_SEED_PROBABILITY = 1e-6
# A single seed below this probability triggers an alignment; otherwise `MIN_HITS` are required.
DECISIVE_SEED_PROBABILITY = 1e-8
# Each item keeps at least this many of its rarest n-grams, even if all its words are common.
MIN_SEEDS = 8
MIN_HITS = 2
BITS_PER_KEY = 4096
MAX_BITMAP_BITS = 1 << 28
ALIGNMENT_SCHEMA = (
    "doc_id long, item_key long, size int, score long, start long, end long"
)


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    *,
    seed_words: int = 3,
    min_item_words: int = 6,
    min_similarity: float = 0.5,
    long_match_words: int = 13,
) -> DataFrame:
    """Return `doc_id, item_id, similarity, start, end` for each test item found in a document.

    `items` must have `item_id` and `text` columns. `similarity` is the best local alignment score
    divided by the score of an exact copy. `start` and `end` are its zero-based word offsets; ties
    go to the earliest alignment. A match is reported if it reaches `min_similarity` or the score
    of `long_match_words` consecutive matching words. Items with fewer than `min_item_words` words
    are too short to indicate a leak and are ignored. Rows with the same id, including null, are
    treated as one document or item with multiple texts.
    """
    if not 0 < seed_words < min_item_words:
        raise ValueError(
            "a seed must have some words, and fewer than the shortest item"
        )
    use_small_batches(docs.sparkSession)
    texts = select_id_and_text(docs)
    # Deduplicate items by word sequence so each is aligned once; their ids are joined back later.
    unique_items = store_with_row_keys(
        _hash_items(items, seed_words)
        .filter(F.size("item_words") >= min_item_words)
        .groupBy("item_words", "grams")
        .agg(F.collect_set(F.struct("item_id")).alias("ids"))
    ).withColumnRenamed("row_key", "item_key")
    max_item_words = unique_items.agg(F.max(F.size("item_words"))).first()[0] or 1
    seeds = materialize(_select_rare_seeds(unique_items, texts, seed_words))
    seed_filters = _build_bitmap_filter(seeds, "gram"), _build_bitmap_filter(
        seeds.filter("is_decisive"), "gram"
    )
    passages = store_with_row_keys(
        _find_candidate_passages(
            texts, *seed_filters, seed_words, reach=2 * max_item_words
        )
    )

    hits = passages.select("row_key", F.inline("hits"))
    diagonal = F.col("place") - F.col("item_place")
    weighted_hits = F.sum(F.when(F.col("is_decisive"), MIN_HITS).otherwise(1))
    candidates = materialize(
        salted_join(hits, seeds, ["gram"], spread_by="row_key")
        .groupBy("row_key", "item_key")
        .agg(
            weighted_hits.alias("n"),
            F.min(diagonal).alias("first"),
            F.max(diagonal).alias("last"),
        )
        .filter(F.col("n") >= MIN_HITS)
    )
    alignments = (
        salted_join(
            candidates,
            unique_items.drop("grams", "ids"),
            ["item_key"],
            spread_by="row_key",
        )
        .repartition(get_shuffle_partitions(docs.sparkSession), "row_key")
        .join(passages.drop("hits"), "row_key")
        .mapInArrow(_align_batches, ALIGNMENT_SCHEMA)
        .withColumn("similarity", F.col("score") / (MATCH * F.col("size")))
    )
    is_leak = (F.col("similarity") >= min_similarity) | (
        F.col("score") >= MATCH * long_match_words
    )
    best_alignment = F.min(
        F.struct((-F.col("similarity")).alias("order"), "start", "end", "similarity")
    )
    item_ids = unique_items.select("item_key", F.inline("ids"))
    return (
        salted_join(
            materialize(alignments.filter(is_leak)),
            item_ids,
            ["item_key"],
            spread_by="doc_id",
        )
        .groupBy("doc_id", "item_id")
        .agg(best_alignment.alias("best"))
        .select("doc_id", "item_id", "best.similarity", "best.start", "best.end")
    )


def flag_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return `doc_id, contaminated, n_items` and the best match in `leaks`, if any, for each id.

    The best match supplies `item_id, similarity, start, end`; ties go to the smallest item id.
    """
    best_leak = F.min(
        F.struct(-F.col("similarity"), "item_id", "similarity", "start", "end")
    )
    leak_summary = leaks.groupBy(F.col("doc_id").alias("leaking_id")).agg(
        F.count("*").alias("n_items"), best_leak.alias("best")
    )
    doc_ids = docs.select(document_id()).distinct()
    return doc_ids.join(
        leak_summary, F.col("doc_id").eqNullSafe(F.col("leaking_id")), "left"
    ).selectExpr(
        "doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "best.item_id",
        "coalesce(best.similarity, 0) AS similarity",
        "best.start",
        "best.end",
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """Drop documents that contain a test item. `options` are passed to `find_leaks`."""
    return exclude_doc_ids(
        docs, find_leaks(docs, items, **options).select("doc_id").distinct()
    )


def smith_waterman(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the best local alignment's score and its start and end offsets in the passage."""
    score, item_end, end = _find_best_cell(item, passage)
    _, _, length = _find_best_cell(item[:item_end][::-1], passage[:end][::-1])
    return score, end - length, end


def _find_best_cell(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the score, row and column of the first maximum in the alignment matrix."""
    gap_costs = -GAP * np.arange(len(passage) + 1)
    row = np.zeros(len(passage) + 1, np.int64)
    best = (0, 0, 0)
    for row_idx, word in enumerate(item, start=1):
        row[1:] = np.maximum(
            row[:-1] + np.where(passage == word, MATCH, MISMATCH), row[1:] + GAP
        )
        # With a linear gap penalty, gaps along the row reduce to a cumulative maximum.
        row = np.maximum.accumulate(np.maximum(row, 0) + gap_costs) - gap_costs
        if row[col_idx := row.argmax()] > best[0]:
            best = (int(row[col_idx]), row_idx, int(col_idx))
    return best


def _align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        results = np.empty((4, batch.num_rows), np.int64)
        columns = [
            to_list(batch[name]) for name in ("item_words", "words", "first", "last")
        ]
        for i, (item, passage, min_diagonal, max_diagonal) in enumerate(zip(*columns)):
            offset = max(min_diagonal - len(item), 0)
            score, start, end = smith_waterman(
                item, passage[offset : max_diagonal + 2 * len(item)]
            )
            results[:, i] = len(item), score, offset + start, offset + end
        results[2:] += batch["origin"].to_numpy()
        yield pa.record_batch(
            [
                batch["doc_id"],
                batch["item_key"],
                results[0].astype(np.int32),
                *results[1:],
            ],
            names=["doc_id", "item_key", "size", "score", "start", "end"],
        )


def _hash_items(items: DataFrame, seed_words: int) -> DataFrame:
    """Hash the words and n-grams of each item."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words = extract_lowercase_words(batch["text"])
            hashes = words.hashes()
            grams = [
                hash_ngrams(item, seed_words)
                for item in np.split(hashes, words.bounds[1:-1])
            ]
            yield pa.record_batch(
                {
                    "item_id": batch["doc_id"],
                    "item_words": to_lists(
                        pa.array(hashes.view(np.int64)), np.diff(words.bounds)
                    ),
                    "grams": pa.array(grams, pa.list_(pa.int64())),
                }
            )

    unique_items = select_id_and_text(
        items.selectExpr("item_id AS doc_id", "text")
    ).distinct()
    return unique_items.mapInArrow(
        hash_batches, "item_id long, item_words array<long>, grams array<long>"
    )


def _build_bitmap_filter(rows: DataFrame, name: str) -> Broadcast:
    """Broadcast a bitmap filter of the hashes in column `name`, capped at 32 MB.

    The filter has no false negatives and few false positives.
    """
    n_bits = min(
        1 << (BITS_PER_KEY * max(rows.count(), 1)).bit_length(), MAX_BITMAP_BITS
    )
    masks = (
        rows.selectExpr(f"{name} & {n_bits - 1} AS bit")
        .groupBy(F.expr("bit div 64 AS place"))
        .agg(F.expr("bit_or(shiftleft(1L, int(bit % 64))) AS mask"))
        .toArrow()
    )
    bitmap = np.zeros(n_bits // 64, np.int64)
    bitmap[masks["place"].to_numpy()] = masks["mask"].to_numpy()
    return rows.sparkSession.sparkContext.broadcast(bitmap)


def _might_contain(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return (bitmap[(hashes >> 6) & (len(bitmap) - 1)] >> (hashes & 63)) & 1 == 1


def _select_rare_seeds(
    items: DataFrame, texts: DataFrame, seed_words: int
) -> DataFrame:
    """Select seeds by corpus word frequency, as `gram, item_key, item_place, is_decisive`."""
    item_words = items.select(
        "item_key", F.posexplode("item_words").alias("item_place", "word")
    )
    word_filter = _build_bitmap_filter(item_words, "word")

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            hashes = extract_lowercase_words(batch["text"]).hashes().view(np.int64)
            # Count words that appear in no item under hash 0, since only their total matters.
            unique_hashes, counts = np.unique(
                hashes * _might_contain(word_filter.value, hashes), return_counts=True
            )
            yield pa.record_batch({"word": unique_hashes, "n": counts})

    partial_counts = texts.select("text").mapInArrow(count_words, "word long, n long")
    word_counts = materialize(partial_counts.groupBy("word").agg(F.sum("n").alias("n")))
    total_words = word_counts.agg(F.sum("n")).first()[0] or 1

    grams = items.select("item_key", F.posexplode("grams").alias("item_place", "gram"))
    item_window = Window.partitionBy("item_key")
    probability = F.product(F.coalesce("n", F.lit(1)) / total_words).over(
        item_window.orderBy("item_place").rowsBetween(0, seed_words - 1)
    )
    is_rare = F.col("chance") < max(RARE_SEED_PROBABILITY, 1 / total_words)
    return (
        salted_join(item_words, word_counts, ["word"], spread_by="item_key", how="left")
        .withColumn("chance", probability)
        .join(grams, ["item_key", "item_place"])
        .withColumn("rank", F.row_number().over(item_window.orderBy("chance", "gram")))
        .filter(is_rare | (F.col("rank") <= MIN_SEEDS))
        .withColumn("is_decisive", F.col("chance") < DECISIVE_SEED_PROBABILITY)
        .select("gram", "item_key", "item_place", "is_decisive")
    )


def _find_candidate_passages(
    texts: DataFrame,
    seed_filter: Broadcast,
    decisive_filter: Broadcast,
    seed_words: int,
    reach: int,
) -> DataFrame:
    """Return `doc_id, origin, words, hits` for passages that may contain seeds.

    Passages are sliding windows of `2 * reach` words with a stride of `reach`, so any span of up
    to `reach` words is fully contained in one of them.
    """

    def extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words = extract_lowercase_words(batch["text"])
            hashes = words.hashes()
            grams = hash_ngrams(hashes, seed_words)
            hits = np.flatnonzero(_might_contain(seed_filter.value, grams))
            cum_weights = lengths_to_offsets(
                np.where(
                    _might_contain(decisive_filter.value, grams[hits]), MIN_HITS, 1
                )
            )

            passage_offsets = lengths_to_offsets(-(-np.diff(words.bounds) // reach))
            row_idx = offsets_to_segment_ids(passage_offsets)
            origin = (np.arange(len(row_idx)) - passage_offsets[row_idx]) * reach
            start = words.bounds[row_idx] + origin
            end = np.minimum(start + 2 * reach, words.bounds[row_idx + 1])
            first_hit, end_hit = hits.searchsorted([start, end - seed_words + 1])
            has_new_words = (origin == 0) | (end - start > reach)
            selected = np.flatnonzero(
                has_new_words
                & (cum_weights[end_hit] - cum_weights[first_hit] >= MIN_HITS)
            )

            n_words = (end - start)[selected]
            n_hits = (end_hit - first_hit)[selected]
            passage_words = hashes.view(np.int64)[
                concat_ranges(start[selected], n_words)
            ]
            passage_hits = hits[concat_ranges(first_hit[selected], n_hits)]
            hit_offsets = passage_hits - np.repeat(start[selected], n_hits)
            hit_structs = pa.StructArray.from_arrays(
                [grams[passage_hits], hit_offsets], ["gram", "place"]
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_idx[selected]),
                    "origin": origin[selected],
                    "words": to_lists(pa.array(passage_words), n_words),
                    "hits": to_lists(hit_structs, n_hits),
                }
            )

    hits_ddl = "hits array<struct<gram: long, place: long>>"
    return texts.mapInArrow(
        extract_passages, f"doc_id long, origin long, words array<long>, {hits_ddl}"
    )
