"""Build a sharded training mix from raw documents.

The pipeline filters out low-quality documents, removes near-duplicates, then drops documents that
overlap with a benchmark. The rest are resampled to the target source weights and sharded.

Each stage takes a Spark session, the previous stage's output, and the directory containing the
``documents``, ``labels`` and ``benchmark`` tables. All stages except the last preserve the input
columns. See the operator docstrings for how nulls, duplicate rows and unusual text are handled;
empty input produces empty output.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from forecourt.llm import decontamination, jaccard, mixing, queries, sharding
from forecourt.session import build_session
from forecourt.sources.files import Location
from forecourt.sources.scratch import clear_scratch, written


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the ``labels`` table."""
    return queries.quality_classifier(spark, sf_dir).keep_good(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents by Jaccard similarity of 5-word shingles, with a threshold of 0.8."""
    return jaccard.drop_near_duplicates(docs, width=5, threshold=0.8)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or an entire shorter item."""
    return decontamination.decontaminate(
        docs, queries.table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source weights; repeated documents keep their id."""
    weights = mixing.assign_cyclic_weights(docs, queries.SOURCE_WEIGHTS)
    return mixing.mix(docs, weights, queries.MIX_BUDGET, queries.MIX_REPEATS)


def place_in_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add a ``shard`` column with each document's shard assignment."""
    return sharding.with_shard(docs, queries.NUM_SHARDS)


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("sharding", place_in_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, materializing each result in the shared scratch directory."""
    docs = queries.table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run all stages and write the shards. Fail fast if the output directory already exists."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a sharded training mix."
    )
    parser.add_argument(
        "corpus", help="the folder with the tables documents, labels and benchmark"
    )
    parser.add_argument(
        "output", help="a new folder, which gets a Parquet folder for each shard"
    )
    args = parser.parse_args(argv)

    spark = build_session()
    if Location(spark, args.output).exists():
        parser.error(f"{args.output} already exists")
    try:
        sharding.write_shards(run(spark, args.corpus), args.output)
    finally:
        clear_scratch(spark)


if __name__ == "__main__":
    main()
