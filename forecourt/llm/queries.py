"""Queries that run the corpus operators with production settings on one data directory.

The directory contains ``documents``, ``labels``, ``benchmark``, ``pages``, ``embeddings`` and
``conversations``, each stored as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    crc32,
    inline,
    length,
    lit,
    sha2,
    size,
    struct,
)

from forecourt.llm import (
    decontamination,
    extraction,
    jaccard,
    lines,
    mixing,
    sharding,
    urls,
)
from forecourt.llm.neighbours import find_nearest_neighbours
from forecourt.llm.quality import THRESHOLD, QualityClassifier

SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MIX_REPEATS = 2

NUM_SHARDS = 64
NUM_FOLDS = 5
QUERY_ID_MODULUS = 100

# Each rule is (host, path, verdict).
URL_RULES = (
    ("org", "/", urls.ALLOW),
    ("example.org", "/es/", urls.BLOCK),
    ("example.org", "/en/1", urls.BLOCK),
    ("com", "/fr/", urls.ALLOW),
    ("com", "/de/", urls.BLOCK),
)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's overlap with the benchmark and the items it matches."""
    matched = decontamination.with_benchmark_matches(
        table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark")
    )
    return matched.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to a mix 1.5 times the corpus size."""
    documents = table(spark, data_dir, "documents")
    weights = mixing.assign_cyclic_weights(documents, SOURCE_WEIGHTS)
    mix_plan = mixing.with_copy_counts(documents, weights, MIX_BUDGET, MIX_REPEATS)
    sampled_words = (col("size") * col("copies")).alias("taken")
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a word-trigram Jaccard threshold of 0.9."""
    components = jaccard.with_components(
        table(spark, data_dir, "documents"), width=3, threshold=0.9
    )
    return components.select("doc_id", "n_shingles", "component_id")


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 64 shards."""
    return sharding.with_shard(table(spark, data_dir, "documents"), NUM_SHARDS)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is divisible by 100."""
    embeddings = table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings, embeddings.filter(col("vec_id") % QUERY_ID_MODULUS == 0)
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page is allowed or blocked, and the rule that matched."""
    rules_array = array(*(struct(*map(lit, rule)) for rule in URL_RULES))
    rules = (
        spark.range(0, 1, 1, 1)
        .select(inline(rules_array))
        .toDF("host", "path", "verdict")
    )
    verdicts = urls.with_verdicts(table(spark, data_dir, "pages"), rules)
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in five or more sources from each document."""
    cleaned = lines.remove_boilerplate(table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "text", "n_lines", "n_removed")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether its label was held out from training."""
    score = quality_classifier(spark, data_dir).score().alias("score")
    held_out = _is_held_out().alias("held_out")
    scored = table(spark, data_dir, "documents").select("doc_id", held_out, score)
    return scored.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))


def quality_classifier(spark: SparkSession, data_dir: str) -> QualityClassifier:
    """Train the quality classifier, holding out one fifth of the labels as a test set."""
    labels = table(spark, data_dir, "labels").filter(~_is_held_out())
    return QualityClassifier.fit(table(spark, data_dir, "documents"), labels)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each page as plain text."""
    extracted = extraction.with_main_text(table(spark, data_dir, "pages"))
    n_chars = length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars, "content_path")


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % NUM_FOLDS).eqNullSafe(0)
