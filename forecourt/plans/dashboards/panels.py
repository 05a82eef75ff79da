"""Panels for the two dashboards, each a small DataFrame that is ready to plot.

Most panels read weighted facts (rows with a ``copies`` count) pre-aggregated to the finest grain
that any panel needs. Models are grouped by name, so IDs that share a name are combined. The name
is always the final tiebreaker.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_first,
    asc_nulls_last,
    desc,
    desc_nulls_last,
    explode,
)

from forecourt.functions.measures import (
    fact_count,
    mean_rating,
    money_sum,
    null_to_zero,
    revenue,
)
from forecourt.functions.text import words
from forecourt.operators.ranking import get_top_n, with_percent_of_total

# Row limits for the top and bottom rankings, the most-sold ranking and the word cloud.
TOP_N = 5
MOST_SOLD_COUNT = 10
CLOUD_WORD_COUNT = 50


def model_name_order() -> Column:
    return asc_nulls_last("model_name")


def aggregate_sales(facts: DataFrame, *grain: str) -> DataFrame:
    """Aggregate weighted transaction facts by model name, payment method or both."""
    return facts.groupBy(*grain).agg(
        revenue().alias("revenue"), fact_count().alias("transaction_count")
    )


def sales_totals(sales_df: DataFrame, *keys: str) -> DataFrame:
    """Sum revenue and transaction count by ``keys``. With no keys, return exactly one row."""
    return sales_df.groupBy(*keys).agg(
        money_sum("revenue").alias("revenue"),
        null_to_zero(F.sum("transaction_count")).alias("transaction_count"),
    )


def highest_revenue(sales_df: DataFrame, limit: int = TOP_N) -> DataFrame:
    """Return the model names with the highest revenue."""
    order_by = [desc_nulls_last("revenue"), model_name_order()]
    return get_top_n(sales_totals(sales_df, "model_name"), order_by, limit)


def lowest_revenue(sales_df: DataFrame, limit: int = TOP_N) -> DataFrame:
    """Return the model names with the lowest revenue. Null revenue ranks first."""
    order_by = [asc_nulls_first("revenue"), model_name_order()]
    return get_top_n(sales_totals(sales_df, "model_name"), order_by, limit)


def most_sold(sales_df: DataFrame, limit: int = MOST_SOLD_COUNT) -> DataFrame:
    """Return the model names with the most transactions."""
    order_by = [desc("transaction_count"), model_name_order()]
    return get_top_n(sales_totals(sales_df, "model_name"), order_by, limit)


def revenue_shares(sales_df: DataFrame) -> DataFrame:
    """Return each model name's percentage of total revenue."""
    return with_percent_of_total(sales_totals(sales_df, "model_name"), "revenue")


def payment_shares(sales_df: DataFrame) -> DataFrame:
    """Return each payment method's percentage of all transactions."""
    return with_percent_of_total(
        sales_totals(sales_df, "payment_method"), "transaction_count"
    )


def aggregate_ratings(facts: DataFrame) -> DataFrame:
    """Aggregate weighted review facts by model name and rating. The result is still weighted."""
    return facts.groupBy("model_name", "rating").agg(fact_count().alias("copies"))


def rating_totals(ratings_df: DataFrame, *keys: str) -> DataFrame:
    """Return the mean rating and review count by ``keys``. The count includes unrated reviews."""
    return ratings_df.groupBy(*keys).agg(
        mean_rating().alias("avg_rating"), fact_count().alias("review_count")
    )


def rating_tiebreakers() -> list[Column]:
    """Return the tiebreakers for both top and bottom rankings: most reviews, then model name."""
    return [desc("review_count"), model_name_order()]


def best_rated(ratings_df: DataFrame, limit: int = TOP_N) -> DataFrame:
    """Return the model names with the highest mean rating, with no minimum review count."""
    order_by = [desc_nulls_last("avg_rating"), *rating_tiebreakers()]
    return get_top_n(rating_totals(ratings_df, "model_name"), order_by, limit)


def worst_rated(ratings_df: DataFrame, limit: int = TOP_N) -> DataFrame:
    """Return the model names with the lowest mean rating. Unrated models rank first."""
    order_by = [asc_nulls_first("avg_rating"), *rating_tiebreakers()]
    return get_top_n(rating_totals(ratings_df, "model_name"), order_by, limit)


def rating_shares(ratings_df: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Return each rating's percentage of reviews, overall or within each ``per`` group."""
    counts_df = ratings_df.groupBy(*per, "rating").agg(
        fact_count().alias("review_count")
    )
    return with_percent_of_total(counts_df, "review_count", per)


def word_counts(facts: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Count word occurrences in the comments of weighted review facts."""
    words_df = facts.select(*per, explode(words("comment")).alias("word"), "copies")
    return words_df.groupBy(*per, "word").agg(fact_count().alias("frequency"))


def word_cloud(
    counts_df: DataFrame, per: Sequence[str] = (), limit: int = CLOUD_WORD_COUNT
) -> DataFrame:
    """Return the most frequent words from the output of :func:`word_counts`."""
    ranked_df = get_top_n(counts_df, [desc("frequency"), asc("word")], limit, per)
    return ranked_df.select(*per, "place", "word", "frequency")
