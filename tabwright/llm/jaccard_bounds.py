"""Candidate pair generation over short columns (rare shingles), with size-based pruning.

`ratio` is the similarity threshold as a fraction. See `llm.jaccard` for the full algorithm.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.llm.joins import salted_join
from tabwright.runtime.storage import materialize

# A follower must contain at least this fraction of its head's shared entries. Those entries are in
# short columns, which caps the followers per head at four times the short column limit.
FOLLOWER_FRACTION = 1 / 4


def classify_entries(
    rows: DataFrame, ratio: Fraction, short_column: int, is_last: bool = False
) -> DataFrame:
    """Classify each set's entries in one column block by shingle frequency (column `height`).

    `rare` counts the entries in short columns, and `shared` lists those that also occur in another
    set. `missing` is the number of additional rare entries needed to settle the set.

    The last block adds `ties`, one member from each of the `missing` shortest long columns; `core`,
    the count and two checksums of all entries that occur in other sets; and `centrality`, the total
    frequency of those entries divided by the set size.
    """
    gram_aggs = [F.count("*").alias("height")]
    is_long = F.col("height") > short_column
    set_aggs = [
        F.collect_list(F.when(~is_long, F.col("gram"))).alias("shared"),
        F.count_if(is_long).alias("common"),
    ]
    output_cols = ["set_id", "size", "rare", "missing", "shared"]
    if is_last:
        gram_aggs.append(F.min("set_id").alias("member"))
        long_columns = F.collect_list(
            F.when(is_long, F.struct("height", "gram", "member"))
        )
        core = F.array(F.count("*"), F.bit_xor(F.xxhash64("gram")), F.bit_xor("gram"))
        set_aggs += [core.alias("core"), F.sum("height").alias("heights")]
        set_aggs.append(F.sort_array(long_columns)["member"].alias("members"))
        neighbors = F.array_distinct(
            F.slice("members", 1, F.col("missing").cast("int"))
        )
        output_cols += [
            neighbors.alias("ties"),
            "core",
            F.expr("heights / size AS centrality"),
        ]

    entries = rows.select("set_id", F.explode("grams").alias("gram"))
    gram_stats = materialize(
        entries.groupBy("gram").agg(*gram_aggs).filter("height > 1")
    )
    shared_entries = salted_join(
        entries, gram_stats, ["gram"], spread_by="set_id", weight="height"
    )
    slack = F.col("size") - _exact_ceil(ratio, "size")
    return (
        rows.select("set_id", "size", F.size("grams").alias("entries"))
        .join(shared_entries.groupBy("set_id").agg(*set_aggs), "set_id", "left")
        .withColumn("rare", F.col("entries") - F.coalesce("common", F.lit(0)))
        .withColumn("missing", F.greatest(slack + 1 - F.col("rare"), F.lit(0)))
        .select(*output_cols)
    )


def find_spanning_pairs(
    rows: DataFrame, ratio: Fraction, settled_only: bool = False
) -> DataFrame:
    """Return a small edge set that transitively connects every pair from `find_candidate_pairs`.

    Near-duplicates each lack different shingles, so their columns differ and each column would
    regenerate the same pairs. To avoid this, sets are first compared only with the most central
    member of each column, the head. Sets that pass the overlap bound become its followers and are
    merged with it into a single row for the full product.
    """
    followers = materialize(_assign_followers(rows, ratio, settled_only))
    merged_rows = _merge_by_head(rows, followers, ratio)
    return followers.union(find_candidate_pairs(merged_rows, ratio, settled_only))


def find_candidate_pairs(
    rows: DataFrame, ratio: Fraction, settled_only: bool = False
) -> DataFrame:
    """Self-join on short columns and return pairs whose overlap can still reach the threshold.

    With `settled_only`, pairs of two unsettled sets are deferred to the next column block.
    """
    candidates = _filter_by_overlap_bound(
        short_products(rows, ratio), ratio, settled_only
    )
    return candidates.selectExpr("a.set_id AS smaller", "b.set_id AS larger")


def short_products(rows: DataFrame, ratio: Fraction) -> DataFrame:
    """Return `a, b, weight` for possible matches; a pair's weights sum to its short-column overlap.

    Unshared entries cannot contribute to an overlap, so sets with too many are pruned before the
    join. Columns with identical members, such as the shingles of a common passage, are merged into
    one column whose `weight` is the number of columns merged.
    """
    entries = _group_short_columns(rows, ratio).select(
        "gram", "weight", F.explode("members")
    )
    return (
        entries.toDF("gram", "weight", "a")
        .join(entries.toDF("gram", "weight", "b"), ["gram", "weight"])
        .filter("a.set_id < b.set_id")
        .filter(F.least("a.sharable", "b.sharable") >= _min_overlap(ratio))
    )


def group_equivalent_sets(
    sets: DataFrame, last_pass: DataFrame, first_pass_pairs: DataFrame, ratio: Fraction
) -> DataFrame:
    """Group sets into equivalence classes.

    Adds the class representative (`leader`), the class's document count (`twin_copies`), and
    whether its sets link to each other (`twins_link`).

    Unsettled sets with the same size and core have the same overlap with every other unsettled set.
    Settled sets, and sets that may match one, form singleton classes.
    """
    paired_ids = first_pass_pairs.select(
        F.explode(F.array(*first_pass_pairs.columns)).alias("set_id")
    )
    cores = materialize(
        last_pass.filter("core IS NOT NULL")
        .select("set_id", "core", "centrality")
        .join(paired_ids, "set_id", "left_anti")
        .join(sets.select("set_id", "size", "copies"), "set_id")
    )
    classes = cores.groupBy("size", "core").agg(
        F.count("*").alias("sets"),
        F.min("set_id").alias("leader"),
        F.sum("copies").alias("twin_copies"),
        (F.col("core")[0] >= _exact_ceil(2 * ratio / (1 + ratio), "size")).alias(
            "twins_link"
        ),
    )
    assignments = salted_join(
        cores, classes, ["size", "core"], spread_by="set_id", weight="sets"
    )
    return sets.join(assignments.drop("size", "copies"), "set_id", "left").selectExpr(
        *sets.columns,
        "centrality",
        "coalesce(leader, set_id) AS leader",
        "coalesce(twin_copies, copies) AS twin_copies",
        "coalesce(twins_link, false) AS twins_link",
    )


def _filter_linkable_sets(rows: DataFrame, ratio: Fraction) -> DataFrame:
    """Keep sets with enough potentially shared (`sharable`) entries to reach the threshold."""
    return (
        rows.filter("shared IS NOT NULL")
        .withColumn("sharable", F.col("size") - F.col("rare") + F.size("shared"))
        .filter(F.col("sharable") >= _exact_ceil(ratio, "size"))
    )


def _group_short_columns(rows: DataFrame, ratio: Fraction) -> DataFrame:
    """Group short columns by `members`, with the smallest `gram` and the count as `weight`."""
    member = F.struct("set_id", "size", "rare", "missing", "sharable").alias("member")
    return (
        _filter_linkable_sets(rows, ratio)
        .select(member, F.explode("shared").alias("gram"))
        .groupBy("gram")
        .agg(F.sort_array(F.collect_list("member")).alias("members"))
        .filter(F.size("members") > 1)
        .groupBy("members")
        .agg(F.min("gram").alias("gram"), F.count("*").alias("weight"))
    )


def _filter_by_overlap_bound(
    products: DataFrame, ratio: Fraction, settled_only: bool
) -> DataFrame:
    """Return `a, b, overlap` where summed weights plus unseen entries can reach the threshold."""
    max_unseen_overlap = F.expr("least(a.size - a.rare, b.size - b.rare)")
    return (
        products.filter("least(a.missing, b.missing) = 0" if settled_only else "true")
        .groupBy("a", "b")
        .agg(F.sum("weight").alias("overlap"))
        .filter(F.col("overlap") + max_unseen_overlap >= _min_overlap(ratio))
    )


def _assign_followers(
    rows: DataFrame, ratio: Fraction, settled_only: bool
) -> DataFrame:
    """Return at most one `head, set_id` candidate per set, using at most one product per entry."""
    ranking_expr = (
        "transform(members, a -> struct(a.missing = 0, a.sharable / a.size, a))"
    )
    products = (
        _group_short_columns(rows, ratio)
        .withColumn("a", F.array_max(F.expr(ranking_expr))["a"])
        .select("a", F.explode("members").alias("b"), "weight")
        .filter("a.set_id != b.set_id")
    )
    return (
        _filter_by_overlap_bound(products, ratio, settled_only)
        .filter(
            F.col("overlap")
            >= FOLLOWER_FRACTION * F.expr("a.sharable - a.size + a.rare")
        )
        .groupBy("b.set_id")
        .agg(F.max(F.struct("overlap", "a.set_id"))["set_id"].alias("head"))
        .select("head", "set_id")
    )


def _merge_by_head(rows: DataFrame, followers: DataFrame, ratio: Fraction) -> DataFrame:
    """Merge sets into one row per head that passes the overlap bound whenever any member would.

    The merged row has the union of the members' shared entries and their minimum size. A larger
    member requires more overlap than that size implies, so only its unseen entries in excess of
    the difference count toward the merged row.
    """
    numerator, denominator = (ratio / (1 + ratio)).as_integer_ratio()
    scaled_unseen = f"max({denominator} * (size - rare) - {numerator} * size) + {numerator} * min(size)"
    return (
        _filter_linkable_sets(rows, ratio)
        .filter(F.size("shared") > 0)
        .join(followers, "set_id", "left")
        .groupBy(F.coalesce("head", "set_id").alias("set_id"))
        .agg(
            (
                F.min("size") - _exact_ceil(Fraction(1, denominator), scaled_unseen)
            ).alias("rare"),
            F.min("size").alias("size"),
            F.min("missing").alias("missing"),
            F.array_distinct(F.flatten(F.collect_list("shared"))).alias("shared"),
        )
    )


def _min_overlap(ratio: Fraction) -> Column:
    """Return the minimum overlap for sets `a` and `b` to reach the similarity threshold."""
    return _exact_ceil(ratio / (1 + ratio), "a.size + b.size")


def _exact_ceil(fraction: Fraction, size: str) -> Column:
    """Compute `ceil(fraction * size)` with integer arithmetic so threshold ties are exact."""
    numerator, denominator = fraction.as_integer_ratio()
    return F.expr(f"({numerator} * ({size}) + {denominator - 1}) div {denominator}")
