"""Tests for license detection. The notices are synthetic test data and do not license anything."""

import random
import re

from hypothesis import given, settings, strategies as st

from tabwright.llm.license_rules import Rule, build_default_rules
from tabwright.llm.licenses import scan_licenses
from tests.llm.texts import with_clashing_columns
from tests.support import physical_plan, rows

NOTICES = {
    "SPDX-License-Identifier: Apache-2.0": ["apache-2"],
    "Under the GNU Lesser General Public License, version 2.1.": ["lgpl-2.1"],
    "Dual: GPLv3 or the BSD 3-Clause licence": ["gpl-3", "bsd-3-clause"],
    "CC BY-NC-SA 4.0": ["cc-by-nc-sa-4"],
    "Creative Commons Attribution-ShareAlike": ["cc-by-sa"],
    "See https://creativecommons.org/licenses/by/3.0/": ["cc-by-3"],
    "Permission is hereby granted, free of charge,\n# to any person obtaining a copy": [
        "mit"
    ],
    "© Beispiel. Alle Rechte vorbehalten.": ["all-rights-reserved"],
    "Wir fahren mit dem Zug; submit license plates by cc.": [],
}


def brute_force_scan(text: str, rules: list[Rule]) -> list[tuple]:
    """Apply every rule to the text, then suppress overlapping detections by pairwise comparison."""
    detections = [
        (
            *[len(text[:offset].split()) for offset in m.span()],
            r.label,
            r.priority,
            n,
            r.pinned,
        )
        for n, r in enumerate(rules)
        for m in re.finditer(rf"(?<![^ ])(?:{r.pattern})(?![^ ])", text)
    ]

    def has_precedence(a, b):
        return (-a[3], a[4]) < (-b[3], b[4])

    def subsumes(a, b):
        return (
            a[0] <= b[0] and a[1] >= b[1] and (a[:2] != b[:2] or has_precedence(a, b))
        )

    def suppresses(a, b):
        return a[0] < b[1] and a[1] > b[0] and has_precedence(a, b)

    outermost = [b for b in detections if not any(subsumes(a, b) for a in detections)]
    unsuppressed = [
        b for b in outermost if not any(suppresses(a, b) for a in outermost)
    ]
    return sorted(d for d in detections if d[5] or d in unsuppressed)


def test_notices_get_their_most_specific_label(documents):
    scanned_df = scan_licenses(documents(list(NOTICES)))
    assert rows(scanned_df, "doc_id", "detections.label") == list(
        enumerate(NOTICES.values())
    )
    assert not re.search("Exchange|Python|Arrow", physical_plan(scanned_df))


def test_keyword_prefilter_and_suppression_match_brute_force_scan(documents):
    rng = random.Random(1)
    phrases = [rng.choices("abc", k=rng.randrange(1, 5)) for _ in range(14)] * 2
    rules = [
        Rule(
            f"label-{n}",
            words[-1],
            " ".join(words),
            rng.choice([10, 50, 90]),
            n % 9 == 0,
        )
        for n, words in enumerate(phrases)
    ]
    texts = [
        " ".join(rng.choices([*"abc", "ab"], k=rng.randrange(30))) for _ in range(300)
    ]
    actual = rows(scan_licenses(documents(texts), rules), "doc_id", "detections")
    assert [[*map(tuple, detections)] for _, detections in actual] == [
        brute_force_scan(t, rules) for t in texts
    ]


@settings(max_examples=400, deadline=None, derandomize=True)
@given(st.sampled_from(build_default_rules()), st.data())
def test_every_match_contains_rule_keyword(rule, data):
    assert rule.keyword in data.draw(st.from_regex(rule.pattern, fullmatch=True)).split(
        " "
    )


def test_handles_edge_case_rows(documents):
    edge_cases = [
        (1, None),
        (2, ""),
        (3, "-_-"),
        (4, "MIT license. " * 20_000),
        *[(None, "GPL")] * 2,
    ]
    scanned_df = scan_licenses(with_clashing_columns(documents(edge_cases)))
    assert rows(
        scanned_df.selectExpr("doc_id", "n_words", "size(detections)", "score")
    ) == [
        *[(None, 1, 1, 0.7)] * 2,
        *[(doc_id, 0, 0, 0.0) for doc_id in (1, 2, 3)],
        (4, 40_000, 20_000, 0.7),
    ]
    assert scan_licenses(documents([])).isEmpty()
