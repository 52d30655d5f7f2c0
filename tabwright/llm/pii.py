"""Information-theoretic PII sanitisation, using only built-in DataFrame functions.

The protected entities are the e-mail addresses, IP addresses, card numbers and phone numbers in the
corpus. Masking an entity is not enough if a co-occurring term, such as its owner's name, identifies
it. A term `t` discloses an entity `c` if their pointwise mutual information,

    PMI(c; t) = log(p(c, t) / (p(c) p(t))),

reaches a given fraction of the entity's information content, `-log p(c)`. Probabilities are
relative document frequencies. A disclosing term is truncated to its stem (a short prefix) if the
stem is too common to disclose the entity, and redacted otherwise.
See Sánchez and Batet, "C-sanitized" (2016).
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.llm.expressions import (
    between,
    select_id_and_text,
    let,
    match_spans,
    prefix_scan,
)
from tabwright.llm.joins import salted_join, store_with_row_keys
from tabwright.runtime.storage import materialize

TERM_CHAR_PATTERN = r"[\p{L}\p{M}\p{N}]"
TERM_PATTERN = TERM_CHAR_PATTERN + "+"
STEM_LENGTH = 3
REDACTION_MARKER = "[REMOVED]"
SPANS_TYPE = "array<struct<start: long, end: long, kind: string, replacement: string>>"


class Detector(NamedTuple):
    """Regex detector for one kind of PII. `clue` is a cheap prefilter; `valid` filters matches."""

    kind: str
    clue: str
    pattern: str
    valid: Callable[[Column], Column]


def _extract_digits(value: Column) -> Column:
    return F.regexp_extract_all(value, F.lit("[0-9]"), 0)


def _is_ipv4_address(value: Column) -> Column:
    octet_pattern = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])"
    return F.forall(
        F.split(value, r"\."), lambda octet: octet.rlike(f"^{octet_pattern}$")
    )


def _is_card_number(value: Column) -> Column:
    def luhn_value(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    luhn_values = F.transform(F.reverse(_extract_digits(value)), luhn_value)
    checksum = F.aggregate(luhn_values, F.lit(0), lambda acc, x: acc + x)
    return F.size(_extract_digits(value)).between(14, 19) & (checksum % 10 == 0)


# The lookbehinds and possessive quantifiers do not affect which strings match. They keep matching
# linear-time and avoid stack overflows on very long runs of letters or digits.
DETECTORS = (
    Detector(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
    ),
    Detector("ip", r"\.[0-9]", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ipv4_address),
    Detector("card", "[0-9]", r"[0-9](?:[ -]?[0-9])++", _is_card_number),
    Detector(
        "phone",
        r"\+",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: F.size(_extract_digits(value)).between(10, 15),
    ),
)


def find_entities(text: Column) -> Column:
    """Return PII mentions as `start, order, end, kind, value` structs.

    Mentions are sorted by start, then by detector. Only mentions of different kinds can overlap.
    """

    def detect(order: int, detector: Detector) -> Column:
        spans = match_spans(text, F.lit(detector.pattern))
        mentions = F.transform(
            F.filter(spans, lambda span: detector.valid(span["value"])),
            lambda span: F.struct(
                span["start"].alias("start"),
                F.lit(order).alias("order"),
                span["end"].alias("end"),
                F.lit(detector.kind).alias("kind"),
                span["value"].alias("value"),
            ),
        )
        return F.when(text.rlike(detector.clue), mentions).otherwise(F.array())

    return F.sort_array(F.concat(*[detect(*entry) for entry in enumerate(DETECTORS)]))


def sanitise(
    docs: DataFrame, *, disclosure: float = 0.9, smoothing: float = 1.0
) -> DataFrame:
    """Redact PII, returning `doc_id`, the sanitised `text` and the replaced `spans` per input row.

    Spans are `start, end, kind, replacement` structs sorted by start, with offsets in code points
    of the original text. Entities are replaced by their kind. In a text that mentions an entity,
    every occurrence of a term that reveals at least the fraction `disclosure` of the entity's
    information content becomes a span of kind `term`. Texts without entities are unchanged.

    A term and an entity co-occur if they appear in the same text, at any distance. Every such pair
    is evaluated, with no minimum count. The estimate of p(entity | term) is smoothed as if the term
    appeared in `smoothing` additional random documents.
    Every row counts as a document, including duplicate rows and rows with null or duplicate ids.
    """
    texts = select_id_and_text(docs)
    scanned_docs = texts.withColumn("mentions", find_entities(F.col("text")))
    has_mentions = F.size("mentions") > 0
    pii_docs = store_with_row_keys(scanned_docs.filter(has_mentions))
    term_counts = _count_term_documents(texts)
    threshold = _DisclosureThreshold(texts.count(), disclosure, smoothing)
    cooccurrences = materialize(_find_cooccurrences(pii_docs, term_counts, threshold))
    disclosing_terms = materialize(
        _find_disclosing_terms(cooccurrences, term_counts, threshold)
    )

    docs_with_spans = pii_docs.join(
        _build_redaction_maps(cooccurrences, disclosing_terms), "row_key", "left"
    ).select("doc_id", "text", _build_redaction_spans().alias("spans"))
    redacted_text = _replace_spans(
        F.col("text"), F.col("spans"), lambda span, _: span["replacement"]
    )
    clean_docs = scanned_docs.filter(~has_mentions).select(
        "doc_id", "text", F.array().cast(SPANS_TYPE)
    )
    return docs_with_spans.withColumn("text", redacted_text).union(clean_docs)


class _DisclosureThreshold(NamedTuple):
    """PMI disclosure threshold, evaluated on rows with `entity_docs` and `term_docs` columns."""

    n_docs: int
    disclosure: float
    smoothing: float

    def information(self) -> Column:
        return F.log(self.n_docs / F.col("entity_docs"))

    def limit(self) -> Column:
        return self.disclosure * self.information()

    def is_reached(self, joint_docs: Column) -> Column:
        smoothed_joint = (
            joint_docs + self.smoothing * F.col("entity_docs") / self.n_docs
        )
        pmi = self.information() + F.log(
            smoothed_joint / (F.col("term_docs") + self.smoothing)
        )
        return (self.information() > 0) & (pmi >= self.limit())


def _extract_terms(text: Column) -> Column:
    """Return the distinct lowercased terms in a text."""
    distinct_terms = F.array_distinct(
        F.regexp_extract_all(text, F.lit(TERM_PATTERN), 0)
    )
    return F.array_distinct(F.transform(distinct_terms, lambda term: F.lower(term)))


def _stem(term: Column) -> Column:
    return F.substring(term, 1, STEM_LENGTH)


def _mask_entities() -> Column:
    """Mask entities with spaces so that their substrings are not matched as terms."""
    return _replace_spans(
        F.col("text"), F.col("mentions"), lambda _, n: F.repeat(F.lit(" "), n)
    )


def _count_term_documents(texts: DataFrame) -> DataFrame:
    terms = texts.select(F.explode(_extract_terms(F.col("text"))).alias("term"))
    return materialize(terms.groupBy("term").agg(F.count("*").alias("term_docs")))


def _normalize_entities(pii_docs: DataFrame) -> DataFrame:
    """Return `row_key, entity, entity_docs` for each row's normalized entities.

    Entities that occur in exactly the same rows are disclosed by the same terms, so they are
    deduplicated to one representative. A long list of addresses then costs no more than one.
    """

    def normalize(mention: Column) -> Column:
        value = F.when(
            mention["kind"].isin("card", "phone"),
            F.concat_ws("", _extract_digits(mention["value"])),
        ).otherwise(F.lower(mention["value"]))
        return F.concat_ws(":", mention["kind"], value)

    distinct_entities = F.array_distinct(F.transform("mentions", normalize))
    row_entities = pii_docs.select(
        "row_key", F.explode(distinct_entities).alias("entity")
    )
    fingerprint = F.array(
        *[F.bit_xor(F.xxhash64(F.lit(seed), "row_key")) for seed in range(2)]
    )
    entities = materialize(
        row_entities.groupBy("entity")
        .agg(F.count("*").alias("entity_docs"), fingerprint.alias("fingerprint"))
        .groupBy("entity_docs", "fingerprint")
        .agg(F.min("entity").alias("entity"))
        .drop("fingerprint")
    )
    return salted_join(
        row_entities, entities, ["entity"], spread_by="row_key", weight="entity_docs"
    )


def _find_cooccurrences(
    pii_docs: DataFrame, term_counts: DataFrame, threshold: _DisclosureThreshold
) -> DataFrame:
    """Return each row's candidate `entity, term` pairs with their document frequencies.

    A pair's joint count is bounded by the smaller of its two document frequencies. Pairs that miss
    the threshold even at that bound are pruned, which does not affect the result.
    """
    terms = pii_docs.select(
        "row_key", F.explode(_extract_terms(F.col("text"))).alias("term")
    )
    return (
        salted_join(
            terms, term_counts, ["term"], spread_by="row_key", weight="term_docs"
        )
        .join(_normalize_entities(pii_docs), "row_key")
        .filter(threshold.is_reached(F.least("entity_docs", "term_docs")))
    )


def _find_disclosing_terms(
    cooccurrences: DataFrame, term_counts: DataFrame, threshold: _DisclosureThreshold
) -> DataFrame:
    """Return `entity, term, joint_docs, stem_is_safe` for pairs that reach the threshold."""
    disclosing_terms = materialize(
        cooccurrences.groupBy("entity", "term", "entity_docs", "term_docs")
        .agg(F.count("*").alias("joint_docs"))
        .filter(threshold.is_reached(F.col("joint_docs")))
        .select(
            "entity",
            "term",
            "joint_docs",
            _stem(F.col("term")).alias("stem"),
            threshold.limit().alias("limit"),
        )
    )
    # A stem is at least as frequent as its most frequent term, and its PMI with an entity is
    # bounded by its own information content.
    stems = term_counts.groupBy(_stem(F.col("term")).alias("stem")).agg(
        F.log(threshold.n_docs / F.max("term_docs")).alias("stem_information")
    )
    stem_is_safe = (F.length("term") > STEM_LENGTH) & (
        F.col("stem_information") < F.col("limit")
    )
    with_stem_info = salted_join(disclosing_terms, stems, ["stem"], spread_by="entity")
    return with_stem_info.select(
        "entity", "term", "joint_docs", stem_is_safe.alias("stem_is_safe")
    )


def _build_redaction_maps(
    cooccurrences: DataFrame, disclosing_terms: DataFrame
) -> DataFrame:
    """Build each row's `risky` map from disclosing term to whether its stem is safe to keep."""
    return (
        salted_join(
            cooccurrences,
            disclosing_terms,
            ["entity", "term"],
            spread_by="row_key",
            weight="joint_docs",
        )
        .groupBy("row_key", "term")
        .agg(F.bool_and("stem_is_safe").alias("stem_is_safe"))
        .groupBy("row_key")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("term", "stem_is_safe"))).alias(
                "risky"
            )
        )
    )


def _build_redaction_spans() -> Column:
    """Build sorted replacement spans for a row's `mentions` and its `risky` term occurrences."""

    def build_span(
        match: Column, order: Column, kind: Column, replacement: Column
    ) -> Column:
        return F.struct(
            match["start"].alias("start"),
            order.alias("order"),
            match["end"].alias("end"),
            kind.alias("kind"),
            replacement.alias("replacement"),
        )

    def mention_to_span(mention: Column) -> Column:
        placeholder = F.concat(F.lit("["), F.upper(mention["kind"]), F.lit("]"))
        return build_span(mention, mention["order"], mention["kind"], placeholder)

    def term_to_span(term: Column) -> Column:
        stem_is_safe = F.try_element_at("risky", F.lower(term["value"]))
        stem = F.concat(_stem(term["value"]), F.lit("*"))
        replacement = F.when(stem_is_safe, stem).otherwise(REDACTION_MARKER)
        term_span = build_span(term, F.lit(len(DETECTORS)), F.lit("term"), replacement)
        return F.when(stem_is_safe.isNotNull(), term_span)

    term_spans = let(
        _mask_entities(),
        lambda text: F.transform(match_spans(text, F.lit(TERM_PATTERN)), term_to_span),
    )
    disclosing_spans = F.when(
        F.col("risky").isNotNull(), F.array_compact(term_spans)
    ).otherwise(F.array())
    sorted_spans = F.sort_array(
        F.concat(F.transform("mentions", mention_to_span), disclosing_spans)
    )
    return F.transform(sorted_spans, lambda span: span.dropFields("order"))


def _replace_spans(
    text: Column, spans: Column, replace: Callable[[Column, Column], Column]
) -> Column:
    """Replace each span's `n` characters not covered by earlier spans with `replace(span, n)`."""

    def rebuild_text(running_max_ends: Column) -> Column:
        def covered_end(n_spans: Column) -> Column:
            return F.coalesce(F.get(running_max_ends, n_spans - 1), F.lit(0))

        def build_segment(span: Column, index: Column) -> Column:
            start = F.greatest(span["start"], covered_end(index))
            uncovered_length = (span["end"] - start).cast("int")
            prefix = between(text, covered_end(index), start)
            return F.when(
                uncovered_length > 0, F.concat(prefix, replace(span, uncovered_length))
            )

        suffix = between(text, covered_end(F.size(spans)), F.length(text))
        return F.concat_ws("", F.transform(spans, build_segment), suffix)

    return let(prefix_scan(spans["end"], F.greatest), rebuild_text)
