"""Recommend model names that a buyer does not own yet, based on what similar buyers own."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    explode,
    lit,
    log,
    lower,
    sequence,
    struct,
    substring_index,
    trim,
)

from forecourt.operators.frames import union_by_name
from forecourt.operators.joins import lookup_join
from forecourt.operators.ranking import get_top_n
from forecourt.operators.sequences import Sequences, position
from forecourt.sources.scratch import written

RECOMMENDATION_COUNT = 5

# Weight of the global popularity prior, in buyers. Smoothing stabilises scores for small groups.
PRIOR_BUYERS = 100


def recommend(purchases: DataFrame, top_n: int = RECOMMENDATION_COUNT) -> DataFrame:
    """Return the ``top_n`` best-scoring model names that each ``customer_id`` has not bought.

    Buyers are grouped by favourite brand. ``score`` is the estimated share of the buyer's group
    that owns the model. Models are ranked once per group, and a buyer who owns ``k`` models only
    needs the first ``k + top_n`` as candidates. The result is exact, and the cost scales with the
    number of purchases rather than with the cross product of buyers and models.
    """
    owned_models = written(purchases.groupBy("customer_id", "model_name").count())
    buyers = written(_build_buyer_profiles(owned_models)).withColumn(
        "depth", col("names") + top_n
    )
    buyer_ranks = _explode_ranks(buyers).select("customer_id", "taste", "rank")
    candidates = lookup_join(
        buyer_ranks,
        written(_rank_models_by_group(buyers, owned_models)),
        ["taste", "rank"],
    )
    unowned_models = candidates.join(
        owned_models, ["customer_id", "model_name"], "left_anti"
    )
    recommendations = get_top_n(
        unowned_models, [asc("rank")], top_n, per=["customer_id"]
    )
    return recommendations.select("customer_id", "place", "model_name", "score")


def _explode_ranks(df: DataFrame) -> DataFrame:
    return df.withColumn("rank", explode(sequence(lit(1), "depth")))


def _build_buyer_profiles(owned_models: DataFrame) -> DataFrame:
    """Return each buyer's favourite brand (``taste``) and distinct model name count (``names``)."""
    brand = substring_index(lower(trim("model_name")), " ", 1)
    brand_counts = owned_models.groupBy("customer_id", brand.alias("brand")).agg(
        F.sum("count").alias("bought"), count("*").alias("names")
    )
    return brand_counts.groupBy("customer_id").agg(
        F.max(struct("bought", "names", "brand"))["brand"].alias("taste"),
        F.sum("names").alias("names"),
    )


def _rank_models_by_group(buyers: DataFrame, owned_models: DataFrame) -> DataFrame:
    """Rank each group's model names by descending ``score``, covering its maximum ``depth``.

    Models that nobody in a group owns are ordered by global popularity, so only the most popular
    of them can rank within that depth.
    """
    model_name = col("model_name")
    groups = buyers.groupBy("taste").agg(
        count("*").alias("members"), F.max("depth").alias("depth")
    )
    owner_counts = written(
        lookup_join(
            owned_models, buyers.select("customer_id", "taste"), ["customer_id"]
        )
        .groupBy("taste", model_name)
        .agg(count("*").alias("owners"))
    )
    global_counts = owner_counts.groupBy(model_name).agg(
        F.sum("owners").alias("all_owners")
    )
    by_popularity = Sequences.by_value(global_counts, -col("all_owners"), [model_name])
    global_ranks = by_popularity.with_columns(rank=position()).rows
    fallbacks = (
        _explode_ranks(groups).join(global_ranks, "rank").withColumn("owners", lit(0))
    )

    prior = PRIOR_BUYERS * col("all_owners") / buyers.agg(count("*")).scalar()
    scored = (
        union_by_name([owner_counts, fallbacks])
        .groupBy("taste", model_name)
        .agg(F.sum("owners").alias("owners"))
        .join(groups, "taste")
        .join(global_counts, "model_name")
        .withColumn("score", (col("owners") + prior) / (col("members") + PRIOR_BUYERS))
    )
    ranking = Sequences.by_value(scored, -log("score"), [model_name], per=["taste"])
    return ranking.with_columns(rank=position()).rows.select(
        "taste", "rank", model_name, "score"
    )
