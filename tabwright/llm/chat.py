"""Build training conversations from reply trees using only DataFrame functions.

Pointer-jumping self-joins enumerate every root-to-leaf path, the branches of each tree are ranked
by score, and each selected path is rendered turn by turn with this chat template:

    <turn>ROLE<text>TEXT</turn>

Template markers inside a role or text are escaped by inserting a backslash after the `<`. Markers
that already have backslashes there get one more, so escaping is always reversible.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabwright.llm.expressions import between, cumulative_sum
from tabwright.llm.joins import salted_join
from tabwright.runtime.storage import materialize

TURN_START = "<turn>"
TEXT_START = "<text>"
TURN_END = "</turn>\n"
MARKER_LOOKAHEAD = r"(?=\\*+(?:/?turn|text)>)"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, "<" + MARKER_LOOKAHEAD, r"<\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\" + MARKER_LOOKAHEAD, "<")


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into an array of `role, text` structs."""

    def parse_turn(turn: Column) -> Column:
        content = F.substring_index(
            F.substring_index(turn, TURN_END, 1), TURN_START, -1
        )
        return F.struct(
            unescape(F.substring_index(content, TEXT_START, 1)).alias("role"),
            unescape(F.substring_index(content, TEXT_START, -1)).alias("text"),
        )

    return F.transform(
        F.regexp_extract_all(formatted, F.lit(f"(?s).*?{TURN_END}"), 0), parse_turn
    )


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Return the text covered by the loss mask, unescaped and concatenated without separators."""
    parts = F.transform(
        loss_spans, lambda s: unescape(between(formatted, s["start"], s["end"]))
    )
    return F.concat_ws("", parts)


def build_reply_chains(turns: DataFrame) -> DataFrame:
    """Convert a `conv_id, turn, role, text` log to messages that each reply to the previous one.

    Null turns sort last. Rows with duplicate turn numbers are all kept, ordered by role and text.
    """
    turn_window = Window.partitionBy("conv_id").orderBy(
        F.asc_nulls_last("turn"), "role", "text"
    )
    filled_df = turns.select("conv_id", "turn", "role", "text").fillna(
        "", ["role", "text"]
    )
    return filled_df.withColumn(
        "message_id", F.row_number().over(turn_window)
    ).selectExpr(
        "conv_id AS tree_id",
        "message_id",
        "nullif(message_id - 1, 0) AS parent_id",
        "role",
        "text",
        "0D AS score",
    )


def format_best_branches(
    messages: DataFrame, *, branches: int = 1, loss_role: str = "assistant"
) -> DataFrame:
    """Format the top `branches` root-to-leaf paths of each tree, one conversation per path.

    `messages` has columns `tree_id, message_id, parent_id, role, text, score`. The result has
    `tree_id, leaf_id, rank, score, n_turns, formatted, loss_spans`. Paths are ranked by mean
    message score, with ties broken by the smaller leaf id. `loss_spans` holds the `start` and `end`
    code point offsets in `formatted` of each `loss_role` message's text.

    Null roles and texts are treated as empty strings, null scores as 0, and null is a valid tree
    id. A message with a null or missing parent is a root. Rows are deduplicated by tree and message
    id, keeping the highest score. Messages with a null id are excluded, as are messages in a reply
    cycle and their descendants.
    """
    best_message = F.max(
        F.struct(
            F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score"),
            F.col("parent_id")
            .cast(messages.schema["message_id"].dataType)
            .alias("parent"),
            F.coalesce("role", F.lit("")).alias("role"),
            F.coalesce("text", F.lit("")).alias("text"),
        )
    )
    # Wrap the tree id in a struct to make it a null-safe join key.
    nodes = materialize(
        messages.filter(F.col("message_id").isNotNull())
        .groupBy(F.struct("tree_id").alias("tree"), F.col("message_id").alias("node"))
        .agg(best_message.alias("message"))
        .select("tree", "node", "message.*")
    )
    paths = _build_ancestor_paths(nodes)
    score_window = Window.partitionBy("tree").orderBy(F.desc("score"), "leaf")
    top_branches = materialize(
        salted_join(paths, nodes, ["tree", "node"], spread_by="leaf")
        .groupBy("tree", "leaf")
        # Summing in a fixed order keeps ties between branches independent of partitioning.
        .agg(F.sort_array(F.collect_list("score")).alias("scores"))
        .selectExpr(
            "tree",
            "leaf",
            "reduce(scores, 0D, (a, b) -> a + b) / size(scores) AS score",
        )
        .withColumn("rank", F.row_number().over(score_window))
        .filter(F.col("rank") <= branches)
    )
    branch_messages = paths.join(top_branches, ["tree", "leaf"]).join(
        nodes.drop("score"), ["tree", "node"]
    )
    turn = F.struct(
        (-F.col("distance")).alias("order"),
        F.concat(F.lit(TURN_START), escape(F.col("role")), F.lit(TEXT_START)).alias(
            "head"
        ),
        escape(F.col("text")).alias("body"),
        (F.col("role") == loss_role).alias("learned"),
    )
    conversations = branch_messages.groupBy("tree", "leaf", "rank", "score").agg(
        F.sort_array(F.collect_list(turn)).alias("turns")
    )
    formatted_turns = F.transform(
        "turns", lambda t: F.concat(t["head"], t["body"], F.lit(TURN_END))
    )
    return conversations.select(
        "tree.tree_id",
        F.col("leaf").alias("leaf_id"),
        "rank",
        "score",
        F.size("turns").cast("long").alias("n_turns"),
        F.concat_ws("", formatted_turns).alias("formatted"),
        _loss_spans(F.col("turns")).alias("loss_spans"),
    )


def _build_ancestor_paths(nodes: DataFrame) -> DataFrame:
    """Return `tree, leaf, node, distance` for every message on each leaf-to-root path.

    Uses pointer jumping: after `k` iterations, `jumps` maps each message to its ancestor `2**k`
    levels up, and `paths` holds all closer ancestors of the leaves. Joining both to `jumps` doubles
    the depth covered.
    """
    edges = nodes.selectExpr(
        "tree", "node AS origin", "parent AS node", "1L AS distance"
    )
    jumps = salted_join(
        edges, nodes.select("tree", "node"), ["tree", "node"], spread_by="origin"
    )
    leaves = nodes.join(
        edges.select("tree", "node").distinct(), ["tree", "node"], "left_anti"
    )
    initial_paths = leaves.selectExpr(
        "tree", "node AS origin", "node", "0L AS distance"
    )
    frontier = materialize(
        initial_paths.withColumn("is_jump", F.lit(False)).unionByName(
            jumps.withColumn("is_jump", F.lit(True))
        )
    )
    paths = frontier.filter("NOT is_jump")
    jumps = frontier.filter("is_jump")
    prev_n_jumps, n_jumps = None, jumps.count()
    # In a tree the jump count drops every iteration. If it stalls, the rest all lead into cycles.
    while n_jumps not in (0, prev_n_jumps):
        next_hops = jumps.selectExpr(
            "tree", "origin AS node", "node AS target", "distance AS stride"
        )
        extended = salted_join(
            paths.union(jumps), next_hops, ["tree", "node"], spread_by="origin"
        )
        frontier = materialize(
            extended.selectExpr(
                "tree",
                "origin",
                "target AS node",
                "distance + stride AS distance",
                "is_jump",
            )
        )
        paths = paths.union(frontier.filter("NOT is_jump"))
        jumps = frontier.filter("is_jump")
        prev_n_jumps, n_jumps = n_jumps, jumps.count()
    if n_jumps:
        paths = paths.join(jumps, ["tree", "origin"], "left_anti")
    return paths.selectExpr("tree", "origin AS leaf", "node", "distance")


def _loss_spans(turns: Column) -> Column:
    def build_span(turn: Column, turn_end: Column) -> Column:
        end = turn_end - len(TURN_END)
        span = F.struct((end - F.length(turn["body"])).alias("start"), end.alias("end"))
        return F.when(turn["learned"], span)

    turn_lengths = F.transform(
        turns, lambda t: F.length(t["head"]) + F.length(t["body"]) + len(TURN_END)
    )
    return F.array_compact(F.zip_with(turns, cumulative_sum(turn_lengths), build_span))
