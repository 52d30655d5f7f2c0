"""Exact Jaccard self-join on word shingles, as a blocked sparse matrix product.

If `A` is the incidence matrix of distinct sets by shingles, `A @ A.T` holds all pairwise overlaps.
Short columns of `A` are rare shingles, and long columns are frequent ones. Only the parts of the
product that size-based bounds cannot prune are computed:

1. At most `slack = s - ceil(t s)` shingles of a set of size `s` can be absent from a match. If the
   set has more entries than that in the short columns of a column block, every match appears in
   the product over those columns. A join accumulates the overlap counts, pairs with too little
   overlap for their sizes are pruned, and the set is settled. A first pass over a narrow block
   settles most sets; the rest take a second pass over all columns. Sets with more than `slack`
   unshared shingles are excluded from the join, and columns with identical members are merged.
   Small groups of near-duplicates are also merged, after comparison with their most central member.
2. Unsettled sets consist of frequent shingles, as in a large group of near-duplicates. Long columns
   are never expanded into pairs. Instead, each such set gets an edge to one member of each of its
   rarest columns, at least one of which it must share with any match. Sets that differ only in
   unshared shingles, such as one page with varying dates, are equivalent and collapse to one row.
3. The candidate pairs and edges partition `A @ A.T` into diagonal blocks. These are multiplied over
   all columns in bounded-size tiles. Each tile returns a spanning forest and link counts, not pairs.
4. A large block is first multiplied by its most central row. Rows close to this pivot are known to
   belong together, so the tiles among them are skipped and near-duplicate groups take linear time.

Shingles are compared by 64-bit hashes.
"""

from collections.abc import Iterator
from fractions import Fraction

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.llm.components import connected_components
from tabwright.llm.expressions import select_id_and_text
from tabwright.llm.incidence import shingle_sets
from tabwright.llm.jaccard_bounds import (
    group_equivalent_sets,
    classify_entries,
    find_spanning_pairs,
)
from tabwright.llm.jaccard_tiles import multiply_blocks, with_pivots
from tabwright.llm.joins import (
    broadcast_if_small,
    salted_join,
    store_with_row_keys,
    exclude_doc_ids,
)
from tabwright.llm.words import text_slices
from tabwright.runtime.memory import use_small_batches
from tabwright.runtime.storage import materialize

# The first column block covers a fraction of the columns equal to `1 - threshold` plus this margin.
FIRST_BLOCK_MARGIN = Fraction(1, 10)
# Approximate number of entries per row stripe.
STRIPE_ENTRIES = 400_000


def jaccard_join(
    docs: DataFrame,
    n: int = 5,
    threshold: float = 0.8,
    *,
    count_links: bool = True,
    short_column: int = 24,
    stripe_entries: int = STRIPE_ENTRIES,
) -> DataFrame:
    """Return `doc_id, n_shingles, component_id, n_links` for each document.

    Two documents are linked if the Jaccard similarity of their `n`-word shingle sets is greater
    than or equal to `threshold`. `component_id` is the smallest id in the connected component, and
    `n_links` counts directly linked documents, including exact duplicates. A text with no words has
    no links. Rows with a null id are excluded; for repeated ids, the row with the most shingles is
    used. `short_column` and `stripe_entries` are tuning parameters and do not affect the result.

    `count_links=False` omits `n_links` and makes large groups of near-duplicates cheaper.
    """
    if n < 1 or not 0 < threshold <= 1:
        raise ValueError("n must be positive, and the threshold above 0 and at most 1")
    use_small_batches(docs.sparkSession)
    ratio = Fraction(threshold).limit_denominator(1_000_000)
    texts = select_id_and_text(docs).filter(F.col("doc_id").isNotNull())

    first_block_fraction = min(1 - ratio + FIRST_BLOCK_MARGIN, Fraction(1))
    rows = store_with_row_keys(_build_incidence_rows(texts, n, first_block_fraction))
    documents, sets = _deduplicate_sets(rows)
    excluded_keys = materialize(
        rows.select("row_key").join(sets, "row_key", "left_anti")
    )
    rows = rows.join(broadcast_if_small(excluded_keys), "row_key", "left_anti")
    first_pass = materialize(
        classify_entries(
            rows.withColumnRenamed("doc_id", "set_id"), ratio, short_column
        )
    )
    first_pass_pairs = materialize(
        find_spanning_pairs(first_pass, ratio, settled_only=True)
    )

    unsettled_sets = materialize(
        sets.join(first_pass.filter("missing > 0"), "set_id", "left_semi")
    )
    unsettled_rows = materialize(
        _with_full_shingle_sets(
            texts, n, unsettled_sets.select("set_id", "fingerprint")
        )
    )
    last_pass = materialize(
        classify_entries(unsettled_rows, ratio, short_column, is_last=True)
    )
    equivalent_sets = materialize(
        group_equivalent_sets(sets, last_pass, first_pass_pairs, ratio)
    )
    leaders = equivalent_sets.filter("set_id = leader")
    last_pass = materialize(last_pass.join(leaders, "set_id", "left_semi"))

    long_column_edges = last_pass.select("set_id", F.explode("ties"))
    blocks = connected_components(
        first_pass_pairs.union(find_spanning_pairs(last_pass, ratio)).union(
            long_column_edges
        )
    )
    members = with_pivots(
        leaders.join(blocks.toDF("set_id", "block"), "set_id"), stripe_entries
    )
    member_rows = materialize(_with_full_shingle_sets(texts, n, members))
    forests = materialize(
        multiply_blocks(member_rows, ratio, stripe_entries, count_links)
    )
    result = _propagate_to_documents(documents, equivalent_sets, forests)
    return result if count_links else result.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame, n: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Drop near-duplicates, keeping the smallest id per component and all rows with a null id."""
    components = jaccard_join(docs, n, threshold, count_links=False)
    return exclude_doc_ids(docs, components.filter("doc_id != component_id"))


def _build_incidence_rows(
    texts: DataFrame, n: int, column_fraction: Fraction
) -> DataFrame:
    """Replace `text` with its shingle set's `size`, `fingerprint` and `grams`.

    `grams` only includes shingles in the lowest `column_fraction` of the hash range.
    """
    max_hash = int(column_fraction * 2**64) - 2**63 - 1

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            sets = list(shingle_sets(batch["text"], n))
            block_grams = [
                shingles[: shingles.searchsorted(max_hash, "right")]
                for shingles in sets
            ]
            yield (
                batch.drop_columns("text")
                .append_column("size", pa.array(map(len, sets), pa.int64()))
                .append_column(
                    "fingerprint", pa.array(map(xxhash.xxh3_128_digest, sets))
                )
                .append_column("grams", pa.array(block_grams, pa.list_(pa.int64())))
            )

    passthrough_ddl = texts.drop("text").schema.toDDL()
    return texts.mapInArrow(
        shingle_batches,
        f"{passthrough_ddl}, size long, fingerprint binary, grams array<long>",
    )


def _deduplicate_sets(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each document's set, and the distinct sets keyed by their smallest document id."""
    largest_set = F.max(F.struct("size", "fingerprint", "row_key")).alias("row")
    documents = rows.groupBy("doc_id").agg(largest_set).select("doc_id", "row.*")
    sets = (
        documents.filter("size > 0")
        .groupBy("fingerprint", "size")
        .agg(
            F.min("doc_id").alias("set_id"),
            F.min_by("row_key", "doc_id").alias("row_key"),
            F.count("*").alias("copies"),
        )
    )
    return documents, materialize(sets)


def _with_full_shingle_sets(
    texts: DataFrame, n: int, selected_sets: DataFrame
) -> DataFrame:
    """Add `size` and the full `grams` to a materialized table of sets by rereading their texts."""
    lookup = broadcast_if_small(
        selected_sets.withColumnRenamed("fingerprint", "wanted")
    )
    rows = _build_incidence_rows(
        texts.join(lookup, F.col("doc_id") == F.col("set_id")), n, Fraction(1)
    )
    return (
        rows.filter("fingerprint = wanted")
        .drop("doc_id", "fingerprint", "wanted")
        .distinct()
    )


def _propagate_to_documents(
    documents: DataFrame, equivalent_sets: DataFrame, forests: DataFrame
) -> DataFrame:
    """Propagate each leader's component and link count to equivalent sets and their documents."""
    components = connected_components(forests.select("set_id", "root")).toDF(
        "leader", "component"
    )
    degrees = forests.groupBy(F.col("set_id").alias("leader")).agg(
        F.sum("links").alias("links")
    )
    set_results = salted_join(
        equivalent_sets,
        components.join(degrees, "leader"),
        ["leader"],
        spread_by="set_id",
        how="left",
    ).selectExpr(
        "fingerprint",
        "copies",
        "coalesce(component, if(twins_link, leader, set_id)) AS component",
        "coalesce(links, 0) + if(twins_link, twin_copies, copies) - 1 AS links",
    )
    return salted_join(
        documents,
        materialize(set_results),
        ["fingerprint"],
        spread_by="doc_id",
        weight="copies",
        how="left",
    ).selectExpr(
        "doc_id",
        "size AS n_shingles",
        "coalesce(component, doc_id) AS component_id",
        "coalesce(links, 0) AS n_links",
    )
