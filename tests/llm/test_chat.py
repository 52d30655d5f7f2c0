"""Tests for chat formatting. All conversations are synthetic."""

import random

from pyspark.sql import functions as F

from tabwright.llm.chat import (
    format_best_branches,
    extract_loss_text,
    parse_turns,
    build_reply_chains,
)
from tests.llm.texts import with_clashing_columns
from tests.support import rows

MESSAGES = "tree_id long, message_id long, parent_id long, role string, text string, score double"
TURNS = "conv_id long, turn long, role string, text string"


def decode_conversations(conversations_df):
    """Map each `(tree_id, rank)` to its parsed turns and the text selected by its loss mask."""
    formatted = F.col("formatted")
    parsed_df = conversations_df.select(
        "tree_id",
        "rank",
        parse_turns(formatted),
        extract_loss_text(formatted, F.col("loss_spans")),
    )
    return {row[:2]: ([*map(tuple, row[2])], row[3]) for row in parsed_df.collect()}


def test_best_branches_match_brute_force_tree_traversal(table):
    rng, messages, expected = random.Random(1), [], {}
    for tree_id in range(12):
        paths, parents = {None: []}, set()
        for node in rng.sample(range(100), rng.randrange(1, 30)):
            parent = rng.choice(list(paths)[-4:])
            message = (
                rng.choice(["user", "assistant"]),
                f"{tree_id}.{node} ",
                rng.randrange(3) / 2,
            )
            messages.append((tree_id, node, parent, *message))
            paths[node] = [*paths[parent], message]
            parents.add(parent)
        ranked = sorted(
            (-sum(score for *_, score in path) / len(path), leaf, path)
            for leaf, path in paths.items()
            if leaf not in parents
        )
        for rank, (*_, path) in enumerate(ranked[:2], start=1):
            loss_text = "".join(text for role, text, _ in path if role == "assistant")
            expected[tree_id, rank] = ([message[:2] for message in path], loss_text)
    assert (
        decode_conversations(
            format_best_branches(table(MESSAGES, messages), branches=2)
        )
        == expected
    )


def test_control_strings_and_edge_case_turns_round_trip(table):
    rng = random.Random(2)
    fragments = [
        "<",
        "\\",
        "/",
        "turn>",
        "text>",
        "</turn>\n",
        "<turn>",
        "<text>",
        "\n",
        "𝔸",
        "$1",
    ]
    fuzzed_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(8))) for _ in range(400)
    ]
    turn_rows = [(n, 0, "assistant", text) for n, text in enumerate(fuzzed_texts)]
    turn_rows += [(n, 1, fuzzed_texts[-n], text) for n, text in enumerate(fuzzed_texts)]
    edge_cases = [
        (None, "user", "last"),
        (3, None, None),
        (7, "assistant", "é" * 500_000),
    ] * 2
    turn_rows += [(None, *turn) for turn in edge_cases]
    actual = decode_conversations(
        format_best_branches(
            build_reply_chains(with_clashing_columns(table(TURNS, turn_rows)))
        )
    )

    for n, text in enumerate(fuzzed_texts):
        assert actual[n, 1] == ([("assistant", text), (fuzzed_texts[-n], text)], text)
    turns, loss_text = actual[None, 1]
    assert turns[::2] == turns[1::2] == [("", ""), edge_cases[2][1:], ("user", "last")]
    assert loss_text == "é" * 1_000_000


def test_handles_orphans_cycles_duplicates_and_high_fan_out(table):
    messages = [
        (1, 1, 99, "user", "orphan", None),
        (1, 2, 1, "assistant", "worse", 0.1),
        (1, 2, 1, "assistant", "better", 0.9),
        (1, None, 2, "user", "no id", 5.0),
        *[
            (2, *edge, "user", "cycle", 1.0)
            for edge in [(1, 2), (2, 1), (3, 1), (4, 4)]
        ],
        (3, 0, None, "user", "?", 0.0),
        *[(3, n, 0, "assistant", str(n), float(n % 500)) for n in range(1, 1200)],
    ]
    result_df = format_best_branches(table(MESSAGES, messages))
    assert rows(result_df, "tree_id", "leaf_id", "score", "formatted") == [
        (
            1,
            2,
            0.45,
            "<turn>user<text>orphan</turn>\n<turn>assistant<text>better</turn>\n",
        ),
        (3, 499, 249.5, "<turn>user<text>?</turn>\n<turn>assistant<text>499</turn>\n"),
    ]


def test_empty_input_returns_no_conversations(table):
    assert format_best_branches(build_reply_chains(table(TURNS, []))).isEmpty()
