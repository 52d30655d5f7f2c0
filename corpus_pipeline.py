"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the input table directory. Filter
stages return a subset of their input rows unchanged. The final stage returns a manifest with the
position of each document chunk in sequences of 2,048 tokens.

Null text is treated as empty and text is never truncated. Extra columns pass through the filters
regardless of their names, and empty input produces empty output.

Usage: `python corpus_pipeline.py --tables FOLDER --output NEW_FOLDER`.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tabwright.llm.decontamination import drop_contaminated
from tabwright.llm.exact_dedup import drop_exact_duplicates
from tabwright.llm.jaccard import drop_near_duplicates
from tabwright.llm.queries import (
    TOXICITY_THRESHOLD,
    packing_manifest,
    train_toxicity_model,
)
from tabwright.llm.toxicity import drop_toxic
from tabwright.runtime.session import build_session
from tabwright.runtime.storage import release_scratch, materialize
from tabwright.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on `labels` and drop rows scoring 0.7 or more, regardless of id."""
    return drop_toxic(
        docs,
        train_toxicity_model(docs, read_table(spark, sf_dir, "labels")),
        TOXICITY_THRESHOLD,
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on text, ignoring ASCII case and keeping one row with the largest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (Jaccard threshold 0.8, 5-word shingles).

    Rows with a null id or no words are kept. Rows that share an id are kept or dropped together.
    """
    return drop_near_duplicates(docs, n=5, threshold=0.8)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents contaminated by a `benchmark` item, along with any rows sharing their id."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack all rows, including those with empty text or a null or duplicate id."""
    return packing_manifest(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents`, writing each result as Parquet to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main(argv: list[str] | None = None) -> None:
    """Run all stages and write each result to a directory named after its stage."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--tables", required=True, help="holds documents, labels and benchmark"
    )
    parser.add_argument("--output", required=True, help="a new folder for the results")
    args = parser.parse_args(argv)
    spark = build_session("corpus pipeline")
    try:
        docs = read_table(spark, args.tables, "documents")
        for name, stage in STAGES:
            docs = materialize(stage(spark, docs, args.tables), f"{args.output}/{name}")
            print(f"{name}: {docs.count():,} rows")
    finally:
        release_scratch(spark)


if __name__ == "__main__":
    main()
