"""Exact deduplication with content-defined chunking, using only DataFrame functions.

Each text is split at content-defined boundaries. Every distinct chunk gets a hash id that is
checked for collisions, and a text's recipe is its ordered list of chunk ids. Two texts are equal if
and only if their recipes are. Whole documents are never shuffled: chunks are shuffled once for the
collision check, and all grouping and joining uses recipes.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.errors import ValidationError
from tabwright.llm.expressions import (
    ascii_lower,
    restore_columns,
    document_id,
    document_text,
    let,
    set_aside,
)
from tabwright.llm.joins import broadcast_if_small, salted_join, store_with_row_keys
from tabwright.runtime.storage import materialize

# A segment ends at a period, a newline or its 1,024th character.
SEGMENT_PATTERN = r"(?s)[^\n.]{0,1023}."
SEGMENTS_PER_CHUNK = 16
SHA256_BYTES = 32


def split_into_chunks(text: Column) -> Column:
    """Split `text` losslessly into chunks, with boundaries determined by segment hashes.

    An edit therefore changes only nearby chunks. An empty text has no chunks.
    """

    def group_segments(segments: Column) -> Column:
        def mark_boundary(segment: Column, index: Column) -> Column:
            is_boundary = F.pmod(F.xxhash64(segment), F.lit(SEGMENTS_PER_CHUNK)) == 0
            return F.when(is_boundary | (index + 1 == F.size(segments)), index + 1)

        def build_chunk(ends: Column, index: Column) -> Column:
            start = F.coalesce(F.get(ends, index - 1), F.lit(0))
            return F.concat_ws("", F.slice(segments, start + 1, ends[index] - start))

        return let(
            F.array_compact(F.transform(segments, mark_boundary)),
            lambda ends: F.transform(ends, lambda _, index: build_chunk(ends, index)),
        )

    return let(F.regexp_extract_all(text, F.lit(SEGMENT_PATTERN), 0), group_segments)


def distinct_chunks(docs: DataFrame, id_bytes: int = 16) -> DataFrame:
    """Return `chunk_id, chunk` for each distinct chunk, enough to rebuild texts from recipes."""
    chunks = docs.select(
        F.explode(split_into_chunks(document_text())).alias("chunk")
    ).distinct()
    return chunks.select(
        _hash_chunk(F.col("chunk"), id_bytes).alias("chunk_id"), "chunk"
    )


def find_collision_free_id_bytes(docs: DataFrame, id_bytes: int = 16) -> int:
    """Double `id_bytes` until the chunk ids of `docs` have no collisions."""
    while True:
        id_counts = distinct_chunks(docs, id_bytes).groupBy("chunk_id").count()
        if id_counts.filter("count > 1").isEmpty():
            return id_bytes
        if id_bytes >= SHA256_BYTES:
            raise ValidationError("two different chunks have the same SHA-256 digest")
        id_bytes *= 2


def get_chunk_ids(text: Column, id_bytes: int = 16) -> Column:
    """Return the ids of a text's chunks, in order."""
    return F.transform(
        split_into_chunks(text), lambda chunk: _hash_chunk(chunk, id_bytes)
    )


def find_exact_duplicates(
    docs: DataFrame, *, keep: Sequence[str] = (), id_bytes: int = 16
) -> DataFrame:
    """Return `doc_id, keep_id, group_size, kept` and the `keep` columns for each input row.

    Among rows with identical text, the one with the largest id is kept. Null and empty texts form
    one group. Repeated rows all count toward `group_size`, but only one is marked `kept`. A null
    id sorts below all others.
    """
    recipe_col = get_chunk_ids(
        document_text(), find_collision_free_id_bytes(docs, id_bytes)
    ).alias("recipe")
    recipes = store_with_row_keys(
        docs.select(document_id(), recipe_col, *set_aside(keep))
    )
    groups = materialize(
        recipes.groupBy("recipe").agg(
            F.max(F.struct("doc_id", "row_key")).alias("staying"),
            F.count("*").alias("group_size"),
        )
    )
    flagged = salted_join(
        recipes, groups, ["recipe"], spread_by="row_key", weight="group_size"
    ).withColumns(
        {
            "keep_id": F.col("staying.doc_id"),
            "kept": F.col("row_key") == F.col("staying.row_key"),
        }
    )
    return restore_columns(flagged, ["doc_id", "keep_id", "group_size", "kept"], keep)


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate rows by text, ignoring ASCII case.

    Rows with the same id are evaluated independently; if their text also matches, at most one is
    kept.
    """
    join_key = F.struct(document_id(), F.xxhash64(docs["text"]).alias("text_hash"))
    lowercased = docs.select(
        "doc_id", ascii_lower(document_text()).alias("text"), join_key.alias("identity")
    )
    duplicate_keys = materialize(
        find_exact_duplicates(lowercased, keep=["identity"])
        .groupBy("identity")
        .agg(F.bool_and("kept").alias("all_stay"), F.bool_or("kept").alias("one_stays"))
        .filter(~F.col("all_stay"))
    )
    retained_docs = docs.join(
        broadcast_if_small(duplicate_keys),
        join_key == duplicate_keys["identity"],
        "left_anti",
    )
    keep_one_keys = duplicate_keys.filter("one_stays")
    if keep_one_keys.isEmpty():
        return retained_docs
    repeated_docs = docs.join(
        broadcast_if_small(keep_one_keys),
        join_key == keep_one_keys["identity"],
        "left_semi",
    )
    return retained_docs.union(repeated_docs.dropDuplicates(["doc_id", "text"]))


def _hash_chunk(chunk: Column, id_bytes: int) -> Column:
    return F.unhex(F.substring(F.sha2(chunk, 256), 1, 2 * id_bytes))
