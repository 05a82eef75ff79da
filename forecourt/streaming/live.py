"""Live metrics: result tables that are updated after every micro-batch.

Late data is always accepted, so the queries set no event-time watermark and their state grows with
the data. State is partitioned by key across the cluster and kept on disk by RocksDB.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from forecourt.functions.days import DAY_COLUMNS
from forecourt.functions.measures import with_unit_count, money_sum
from forecourt.operators.frames import union_by_name
from forecourt.operators.versions import latest_version
from forecourt.plans.dashboards.panels import word_counts
from forecourt.sources.keyed_table import KeyedTable
from forecourt.sources.tables import CUSTOMERS, PURCHASE
from forecourt.streaming.sinks import fold_sink, upsert_sink


class LiveTable(NamedTuple):
    """A result table and the stream writer that updates it once the caller starts it."""

    table: KeyedTable
    writer: DataStreamWriter


def _build_live_table(agg_df: DataFrame, path: str, keys: list[str]) -> LiveTable:
    table = KeyedTable(agg_df.sparkSession, path, agg_df.schema, keys)
    return LiveTable(table, upsert_sink(agg_df, table))


def live_kpis(lake_transactions: DataFrame, path: str) -> LiveTable:
    """Track transaction count and revenue per load day and payment method.

    Exact duplicate rows are counted once.
    """
    keys = [*DAY_COLUMNS, "payment_method"]
    metrics = count("*").alias("transaction_count"), money_sum("amount").alias(
        "revenue"
    )
    return _build_live_table(
        lake_transactions.dropDuplicates().groupBy(*keys).agg(*metrics), path, keys
    )


def live_word_counts(lake_reviews: DataFrame, path: str) -> LiveTable:
    """Track exact word frequencies per load day, as input for word clouds."""
    counts_df = word_counts(with_unit_count(lake_reviews), per=DAY_COLUMNS)
    return _build_live_table(counts_df, path, [*DAY_COLUMNS, "word"])


def live_customers(lake_customers: DataFrame, path: str) -> LiveTable:
    """Track the latest version of each customer, regardless of arrival order."""
    latest = latest_version(CUSTOMERS.value_columns)
    current_df = (
        lake_customers.groupBy("id")
        .agg(latest.alias("newest"), count("*").alias("rows_seen"))
        .select("id", "newest.*", "rows_seen")
        .select(*CUSTOMERS.lake_schema.names, "rows_seen")
    )
    return _build_live_table(current_df, path, ["id"])


def live_same_day_reviews(
    lake_transactions: DataFrame, lake_reviews: DataFrame, path: str
) -> LiveTable:
    """Track customers who purchase and review a model on the same load day.

    Both streams feed one aggregation instead of a stream-stream join, which would fan out to
    every purchase-review pair for a high-volume customer.
    """
    keys = ["customer_id", "model_id", *DAY_COLUMNS]

    def build_event(kind: str, column: str) -> Column:
        return struct(lit(kind).alias("kind"), col(column).cast("long").alias("value"))

    def explode_events(df: DataFrame, *events: Column) -> DataFrame:
        return df.dropna(subset=keys).select(*keys, inline(array(*events)))

    purchases_df = lake_transactions.filter(col("transaction_type") == PURCHASE)
    purchase_events = explode_events(purchases_df, build_event("purchase", "id"))
    review_events = explode_events(
        lake_reviews, build_event("review", "id"), build_event("rating", "rating")
    )
    kind = col("kind")
    matches_df = (
        union_by_name([purchase_events, review_events])
        .dropDuplicates()
        .groupBy(*keys)
        .agg(
            count_if(kind == "purchase").alias("purchase_count"),
            count_if(kind == "review").alias("review_count"),
            F.min(when(kind == "rating", col("value")))
            .cast("int")
            .alias("lowest_rating"),
        )
        .filter((col("purchase_count") > 0) & (col("review_count") > 0))
    )
    return _build_live_table(matches_df, path, keys)


def live_model_ratings(
    reviews_df: DataFrame, models_df: DataFrame, path: str
) -> LiveTable:
    """Track review count and mean rating per model name.

    Each batch is pre-aggregated by model id before the join, then added to the stored totals.
    """
    schema = (
        "model_name string, review_count bigint, rated_count bigint,"
        " rating_sum bigint, avg_rating double"
    )
    table = KeyedTable(reviews_df.sparkSession, path, schema, ["model_name"])
    metrics = {
        "review_count": count("*"),
        "rated_count": count("rating"),
        "rating_sum": F.sum("rating"),
    }

    def merge_batch(summary_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        batch_totals_df = (
            batch_df.groupBy(col("model_id").alias("id"))
            .agg(*(metric.alias(name) for name, metric in metrics.items()))
            .join(models_df.select("id", "model_name"), "id")
        )
        return (
            union_by_name([batch_totals_df, summary_df])
            .groupBy("model_name")
            .agg(*(F.sum(name).alias(name) for name in metrics))
            .withColumn("avg_rating", try_divide("rating_sum", "rated_count"))
        )

    return LiveTable(table, fold_sink(reviews_df, table, merge_batch))
