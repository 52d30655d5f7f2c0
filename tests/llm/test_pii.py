"""Tests for PII detection and redaction. All names, addresses and numbers are synthetic."""

import random
import re

from pyspark.sql import functions as F

from tabwright.llm.pii import find_entities, sanitise
from tests.llm.texts import VOCABULARY, sample_words, with_clashing_columns
from tests.support import physical_plan, rows


def find_plainly(text: str) -> list[tuple]:
    """Return `(start, end, kind)` for each entity, using conventional regexes as a reference."""

    def extract_digits(value):
        return [int(character) for character in value if character.isdigit()]

    def is_valid_card_number(value):
        reversed_digits = extract_digits(value)[::-1]
        luhn_sum = sum(reversed_digits[::2]) + sum(
            sum(divmod(2 * d, 10)) for d in reversed_digits[1::2]
        )
        return 14 <= len(reversed_digits) <= 19 and luhn_sum % 10 == 0

    detectors = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        ("card", r"[0-9]([ -]?[0-9])+", is_valid_card_number),
        (
            "phone",
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 10 <= len(extract_digits(value)) <= 15,
        ),
    ]
    spans = [
        (*match.span(), kind)
        for kind, pattern, is_valid in detectors
        for match in re.finditer(pattern, text)
        if is_valid(match.group())
    ]
    return sorted(spans, key=lambda span: span[0])


def test_entities_match_reference_regexes(documents):
    rng = random.Random(1)
    fragments = [
        *"a_@..+- (𝔸\n07",
        "255",
        "256",
        "0001",
        "1.2.3",
        "b@c.d",
        "+1 555 010 0100",
    ]
    fragments += ["4111 1111 1111 1111", "00000000000000"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(3000)]
    actual = rows(documents(texts).select("doc_id", find_entities(F.col("text"))))
    spans = [[(e.start, e.end, e.kind) for e in entities] for _, entities in actual]
    assert spans == list(map(find_plainly, texts))


def test_quasi_identifiers_are_generalised_or_redacted(documents):
    rng = random.Random(2)

    def make_filler(n=6):
        return " ".join(sample_words(rng, n, VOCABULARY[:20]))

    texts = [
        f"{make_filler()} write to Marlowe Zyxwell at mz@example.org {make_filler()}"
        for _ in range(4)
    ]
    texts.append(f"ZYXWELL {make_filler(40)} MZ@example.org")
    texts += ["Copied Quibbleton note for +1 555 010 0100"] * 5
    texts += [
        f"{make_filler()} write to the market at {make_filler()}" for _ in range(500)
    ]
    sanitised_df = sanitise(documents(texts))

    expected = [
        re.sub(
            "(?i)zyxwell", "[REMOVED]", re.sub("(?i)mz@example.org", "[EMAIL]", text)
        )
        .replace("Marlowe", "Mar*")
        .replace("Copied Quibbleton note for", " ".join(["[REMOVED]"] * 4))
        .replace("+1 555 010 0100", "[PHONE]")
        for text in texts
    ]
    actual = rows(sanitised_df, "doc_id", "text", "spans.kind")
    assert [text for _, text, _ in actual] == expected
    assert actual[0][2] == ["term", "term", "email"] and actual[-1][2] == []
    assert not re.search("Python|Arrow", physical_plan(sanitised_df))


def test_redacts_entities_seen_once_twice_or_only_in_duplicates(documents):
    texts = ["write to Quibbleton <q@example.org>"]
    texts += ["write to Zyxwell <mz@example.org>"] * 2
    texts += ["write to Vexmoor <v@example.org>"] * 300
    clean_texts = ["write to the market"] * 2000
    actual = rows(sanitise(documents(texts + clean_texts)), "doc_id", "text")
    assert [text for _, text in actual] == ["write to [REMOVED] <[EMAIL]>"] * len(
        texts
    ) + clean_texts


def test_redacts_name_far_from_associated_entity(documents):
    rng = random.Random(3)

    def make_filler(n):
        return " ".join(sample_words(rng, n, VOCABULARY[:20]))

    texts = [
        f"Quibbleton {make_filler(100)} q@example.org +1 555 010 0100" for _ in range(5)
    ]
    texts += [f"Zyxwell {make_filler(100)} mz@example.org" for _ in range(10)]
    texts += [f"{make_filler(100)} Zyxwell mz@example.org" for _ in range(10)]
    # This name is as rare as the others, but seldom co-occurs with the email address.
    texts[0] += " Vexmoor"
    texts += ["Vexmoor"] * 4 + [make_filler(10) for _ in range(500)]
    expected = [
        re.sub(
            r"\w+@example.org",
            "[EMAIL]",
            re.sub("Quibbleton|Zyxwell", "[REMOVED]", text),
        )
        for text in texts
    ]
    expected = [text.replace("+1 555 010 0100", "[PHONE]") for text in expected]
    assert [
        text for _, text in rows(sanitise(documents(texts)), "doc_id", "text")
    ] == expected


def test_handles_edge_case_rows_overlapping_spans_and_long_runs(documents):
    long_text = (
        f"{'a' * 200_000} @ {'1' * 200_000}.1 {'1 ' * 100_000} + x@y{'.z' * 100_000}"
    )
    input_rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (4, "1.2.3.4 é " * 3000),
        (5, "+00000000000000@a.b!"),
    ]
    docs_df = with_clashing_columns(documents([*input_rows, *[(None, "a@b.c")] * 2]))
    assert rows(sanitise(docs_df), "doc_id", "text", "spans.kind") == [
        *[(None, "[EMAIL]", ["email"])] * 2,
        (1, "", []),
        (2, "", []),
        (3, long_text[: long_text.index("x@")] + "[EMAIL]", ["email"]),
        (4, "[IP] é " * 3000, ["ip"] * 3000),
        (5, "[EMAIL]!", ["email", "phone", "card"]),
    ]


def test_empty_input_returns_no_documents(documents):
    assert sanitise(documents([])).isEmpty()
