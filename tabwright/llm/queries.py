"""Queries that run the corpus operators with production parameters on a directory of tables.

Results contain digests and counts instead of texts and token ids, so that they are small enough to
keep as an audit trail and to compare between runs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.llm.chat import (
    format_best_branches,
    extract_loss_text,
    parse_turns,
    build_reply_chains,
)
from tabwright.llm.decontamination import find_leaks, flag_contaminated
from tabwright.llm.exact_dedup import find_exact_duplicates
from tabwright.llm.expressions import ascii_lower, document_text
from tabwright.llm.jaccard import jaccard_join
from tabwright.llm.license_rules import NAME, VERSIONED_NAME, Rule, build_default_rules
from tabwright.llm.licenses import scan_licenses
from tabwright.llm.packing import tokenize_and_split, pack_pieces
from tabwright.llm.pii import DETECTORS, sanitise
from tabwright.llm.sharding import assign_shards
from tabwright.llm.token_counts import UnigramModel, count_tokens
from tabwright.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from tabwright.llm.vocabularies import encoded_length, resolve_tokenizer_path
from tabwright.sources.tables import read_table

TOXICITY_THRESHOLD = 0.7
# Every occurrence of these phrases is reported, even inside a longer signature match.
BASE_PHRASES = (
    Rule("mit", "mit", "under the mit license", VERSIONED_NAME, pinned=True),
    Rule("apache-2", "apache", "apache license version 2", VERSIONED_NAME, pinned=True),
    Rule("cc-by-nc", "cc", "cc by nc", NAME, pinned=True),
)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by the Jaccard similarity of their 3-word shingles (threshold 0.9)."""
    return jaccard_join(read_table(spark, data_dir, "documents"), n=3, threshold=0.9)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format turns as conversations, then parse the output to compute digests and counts."""
    serialized_turns = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    return (
        format_best_branches(build_reply_chains(turns))
        .withColumn("turns", parse_turns(F.col("formatted")))
        .withColumn("loss", extract_loss_text(F.col("formatted"), F.col("loss_spans")))
        .select(
            F.col("tree_id").alias("conv_id"),
            F.size("turns").cast("long").alias("n_turns"),
            F.sha2(F.concat_ws("", serialized_turns), 256).alias("turns_sha256"),
            F.length("loss").cast("long").alias("loss_chars"),
            F.sha2("loss", 256).alias("loss_sha256"),
            F.length("formatted").cast("long").alias("formatted_chars"),
        )
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and flag whether its label was held out from training."""
    docs = read_table(spark, data_dir, "documents")
    model = train_toxicity_model(docs, read_table(spark, data_dir, "labels"))
    return score_toxicity(docs, model).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def train_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train a model on two thirds of the labels, holding out the rest for evaluation."""
    return fit_toxicity(docs, labels.filter(~_is_held_out()))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position after packing into 2,048-token sequences."""
    return packing_manifest(read_table(spark, data_dir, "documents"))


def packing_manifest(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize and pack `docs`, returning each piece's position and a checksum of its token ids."""
    tokenizer_path = resolve_tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    pieces = tokenize_and_split(docs, tokenizer_path, by_word=True)
    packed = pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
    return packed.select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one kept by exact deduplication, ignoring ASCII case."""
    docs = read_table(spark, data_dir, "documents")
    lowercased_docs = docs.select("doc_id", ascii_lower(document_text()).alias("text"))
    hashed_docs = lowercased_docs.withColumn("text_sha256", F.sha2("text", 256))
    return find_exact_duplicates(hashed_docs, keep=["text_sha256"])


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and locate the closest match."""
    docs = read_table(spark, data_dir, "documents")
    return flag_contaminated(
        docs, find_leaks(docs, read_table(spark, data_dir, "benchmark"))
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's tokens using a unigram model with a 32,000-piece vocabulary."""
    model = UnigramModel.from_sentencepiece(
        resolve_tokenizer_path("piece_bpe_32k.model", tokenizer_dir)
    )
    return count_tokens(read_table(spark, data_dir, "documents"), model)


def balanced_shards(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Assign documents to eight shards of nearly equal byte size, co-locating identical texts.

    Token counts use the same tokenizer as sequence packing.
    """
    tokenizer_path = resolve_tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    token_count = encoded_length(spark, document_text(), tokenizer_path, by_word=True)
    docs = read_table(spark, data_dir, "documents")
    checksummed_docs = docs.select(
        "doc_id", "text", F.crc32(document_text()).alias("text_crc32")
    )
    return assign_shards(
        checksummed_docs, 8, tokens=token_count, keep=["text_crc32"]
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "tokens",
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses detected in each document and the positions of base phrase matches."""

    def join_labels(column_name: str) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(f"{column_name}.label")), ",")

    docs = read_table(spark, data_dir, "documents")
    scanned = scan_licenses(docs, [*BASE_PHRASES, *build_default_rules()])
    return scanned.withColumn(
        "base", F.filter("detections", lambda match: match["pinned"])
    ).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.start").alias("first_word"),
        F.array_max("base.start").alias("last_word"),
        join_labels("base").alias("base_labels"),
        join_labels("detections").alias("labels"),
        "score",
    )


def pii_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII counts and the spans of its entities and disclosing terms."""

    def count_spans(kind: str) -> Column:
        matching_spans = F.filter("spans", lambda span: span["kind"] == kind)
        return F.size(matching_spans).cast("long").alias(f"n_{kind}")

    def serialize_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(parts, ",")

    entity_spans = F.filter("spans", lambda span: span["kind"] != "term")
    return sanitise(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[count_spans(detector.kind) for detector in DETECTORS],
        F.sha2(serialize_spans(entity_spans), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
