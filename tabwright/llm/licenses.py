"""Detect licenses with ordered rules in a single pass, using built-in DataFrame functions.

A rule's regex runs only on texts that contain its keyword, so most texts skip all of the hundreds
of rules. Overlapping matches are then resolved in two steps:

1. Matches nested inside another match are dropped: "CC BY-NC-SA" is not also reported as "CC BY".
2. For identical or partially overlapping spans, the match with the higher priority is kept, with
   ties going to the earlier rule.
"""

import json
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.llm.expressions import (
    ascii_lower,
    document_id,
    document_text,
    let,
    match_spans,
    prefix_scan,
)
from tabwright.llm.license_rules import Rule, build_default_rules

# Digits, lowercase ASCII letters and all non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
RULE_TYPE = "struct<number: int, label: string, pattern: string, priority: int, pinned: boolean>"


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """Detect licenses and return `doc_id, n_words, detections, score` for each input row.

    `detections` holds `start, end, label, priority, rule, pinned` structs in text order. Positions
    are zero-based word offsets, `end` is exclusive, and `rule` is an index into `rules`. `score` is
    the highest detection priority, scaled to [0, 1]. A text with no words has no detections and
    scores 0. Rows are scanned independently, including those with null or duplicate IDs.
    """
    rule_map = _rules_by_keyword(build_default_rules() if rules is None else rules)
    words = F.col("words")

    def detect_licenses(keywords: Column) -> Column:
        candidate_rules = F.flatten(
            F.transform(keywords, lambda keyword: rule_map[keyword])
        )
        matches = let(
            F.concat_ws(" ", F.lit(""), words, F.lit("")),
            lambda text: F.flatten(
                F.transform(candidate_rules, lambda rule: _match_rule(text, rule))
            ),
        )
        return F.when(F.size(keywords) > 0, let(matches, _resolve_overlaps)).otherwise(
            F.array()
        )

    extracted_words = F.regexp_extract_all(
        ascii_lower(document_text()), F.lit(WORD_PATTERN), 0
    )
    scanned = docs.select(document_id(), extracted_words.alias("words")).select(
        "doc_id",
        F.size(words).cast("long").alias("n_words"),
        let(F.array_intersect(words, F.map_keys(rule_map)), detect_licenses).alias(
            "detections"
        ),
    )
    max_priority = F.coalesce(F.array_max("detections.priority"), F.lit(0))
    return scanned.withColumn("score", max_priority / 100)


def _rules_by_keyword(rules: Sequence[Rule]) -> Column:
    """Build one constant keyword-to-rules map, keeping the query plan small for any rule count."""
    rule_map = defaultdict(list)
    for index, rule in enumerate(rules):
        whole_word_rule = rule._replace(pattern=f" (?:{rule.pattern})(?= )")
        rule_map[rule.keyword].append({"number": index, **whole_word_rule._asdict()})
    return F.from_json(F.lit(json.dumps(rule_map)), f"map<string, array<{RULE_TYPE}>>")


def _match_rule(text: Column, rule: Column) -> Column:
    """Return the matches of `rule` in `text`, where each word is preceded by a single space."""

    def count_words(segment: Column) -> Column:
        return F.octet_length(segment) - F.octet_length(F.replace(segment, F.lit(" ")))

    return F.transform(
        match_spans(text, rule["pattern"], count_words),
        lambda span: F.struct(
            span["start"].alias("start"),
            span["end"].alias("end"),
            rule["label"].alias("label"),
            rule["priority"].alias("priority"),
            rule["number"].alias("rule"),
            rule["pinned"].alias("pinned"),
        ),
    )


def _resolve_overlaps(found: Column) -> Column:
    resolved_matches = let(_drop_nested_matches(found), _drop_outranked_matches)
    return F.sort_array(
        F.concat(
            F.filter(found, lambda match: match["pinned"]),
            F.filter(resolved_matches, lambda match: ~match["pinned"]),
        )
    )


def _drop_nested_matches(found: Column) -> Column:
    """Drop matches contained in another. The result has strictly increasing starts and ends."""

    def add_sort_key(match: Column) -> Column:
        sort_key = F.array(
            match["start"], -match["end"], -match["priority"], match["rule"]
        )
        return F.struct(sort_key.alias("order"), match.alias("detection"))

    def keep_outermost(sorted_matches: Column) -> Column:
        return let(
            prefix_scan(sorted_matches["end"], F.greatest),
            lambda max_ends: F.filter(
                sorted_matches,
                lambda match, i: (i == 0) | (match["end"] > max_ends[i - 1]),
            ),
        )

    return let(
        F.sort_array(F.transform(found, add_sort_key))["detection"], keep_outermost
    )


def _drop_outranked_matches(outermost: Column) -> Column:
    def should_keep(match: Column, index: Column) -> Column:
        # Starts and ends are distinct, so an n-word match overlaps fewer than n matches per side.
        n = (match["end"] - match["start"]).cast("int")
        neighbors = F.slice(outermost, F.greatest(index + 1 - n, F.lit(1)), 2 * n + 1)
        return ~F.exists(neighbors, lambda other: _outranks(other, match))

    return F.filter(outermost, should_keep)


def _outranks(other: Column, match: Column) -> Column:
    overlaps = (other["start"] < match["end"]) & (other["end"] > match["start"])
    wins_tiebreak = (other["priority"] == match["priority"]) & (
        other["rule"] < match["rule"]
    )
    return overlaps & ((other["priority"] > match["priority"]) | wins_tiebreak)
