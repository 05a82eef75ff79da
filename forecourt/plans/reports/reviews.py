"""Reports on model ratings and review text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    lit,
    struct,
)

from forecourt.functions.days import DAY_COLUMNS, load_day
from forecourt.functions.measures import fact_count, null_to_zero
from forecourt.functions.text import words
from forecourt.operators.joins import lookup_join
from forecourt.operators.ranking import get_top_and_bottom_n
from forecourt.plans.dashboards.panels import TOP_N, rating_tiebreakers, rating_totals
from forecourt.sources.tables import PURCHASE


def rating_leaders_by_month(facts: DataFrame, n: int = TOP_N) -> DataFrame:
    """Return each month's top and bottom ``n`` model names by rating, weighted by ``copies``."""
    month_keys = ["year", "month"]
    totals = rating_totals(facts, *month_keys, "model_name")
    ranked = get_top_and_bottom_n(
        totals, "avg_rating", rating_tiebreakers(), n, per=month_keys
    )
    return ranked.select(
        *month_keys, "side", "place", "model_name", "avg_rating", "review_count"
    )


def vocabulary(facts: DataFrame) -> DataFrame:
    """Compute each word's frequency, weighted by ``copies``, and its distinct review count."""
    tokens = facts.select(
        explode(words("comment")).alias("word"), "review_id", "copies"
    )
    return tokens.groupBy("word").agg(
        fact_count().alias("frequency"),
        count_distinct("review_id").alias("review_count"),
    )


def with_prior_purchases(reviews: DataFrame, transactions: DataFrame) -> DataFrame:
    """Count the author's purchases of the reviewed model as of each lake review's load day.

    Purchases are pre-aggregated into an array of daily counts per customer and model, which avoids
    a many-to-many join for accounts with many purchases and reviews.
    """
    join_keys = ["customer_id", "model_id"]
    purchases = transactions.filter(col("transaction_type") == PURCHASE)
    purchase_history = (
        lookup_join(
            purchases, reviews.select(*join_keys).distinct(), join_keys, "left_semi"
        )
        .groupBy(*join_keys, "id")
        .agg(F.min(load_day()).alias("bought_on"))
        .groupBy(*join_keys, "bought_on")
        .agg(count("*").alias("purchases"))
        .groupBy(*join_keys)
        .agg(collect_list(struct("bought_on", "purchases")).alias("timeline"))
    )
    prior_purchases = F.filter(
        "timeline", lambda entry: entry["bought_on"] <= load_day()
    )
    purchase_count = aggregate(
        prior_purchases["purchases"], lit(0).cast("long"), lambda acc, x: acc + x
    )
    return (
        lookup_join(reviews, purchase_history, join_keys, "left")
        .select(
            col("id").alias("review_id"),
            *join_keys,
            "rating",
            *DAY_COLUMNS,
            null_to_zero(purchase_count).alias("purchase_count"),
        )
        .withColumn("verified", col("purchase_count") > 0)
    )
