"""An all-time sales mart, updated incrementally by merging each warehouse day exactly once."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from forecourt.functions.days import Day
from forecourt.functions.measures import money_sum
from forecourt.sources.day_table import DayPartitionedTable
from forecourt.sources.keyed_table import KeyedTable

MART_COLUMNS = (
    "model_name string, payment_method string,"
    " transaction_count bigint, revenue decimal(20,2), active_days bigint"
)
MART_KEYS = ("model_name", "payment_method")


def sales_mart(spark: SparkSession, path: str) -> KeyedTable:
    """Return the sales mart at ``path``, with one row per model name and payment method."""
    return KeyedTable(spark, path, MART_COLUMNS, MART_KEYS)


def merge_days(
    mart: KeyedTable, transactions: DayPartitionedTable, days: Iterable[Day]
) -> list[Day]:
    """Merge the facts of any unprocessed ``days`` into the mart and return those days.

    Only the new partitions are read. The list of merged days is committed atomically with the
    aggregates, so neither a redelivered day nor a failed run can cause double counting.
    """
    merged_days = [Day(*parts) for parts in mart.notes().get("days", [])]
    new_days = sorted(
        set(days).intersection(transactions.days()).difference(merged_days)
    )
    if not new_days:
        return []
    daily_df = (
        transactions.read(new_days)
        .groupBy(*MART_KEYS, *transactions.day_columns)
        .agg(
            count("*").alias("transaction_count"), money_sum("amount").alias("revenue")
        )
        .select(*MART_KEYS, "transaction_count", "revenue", lit(1).alias("active_days"))
    )
    summary_df = (
        daily_df.unionByName(mart.read())
        .groupBy(*MART_KEYS)
        .agg(
            F.sum("transaction_count").alias("transaction_count"),
            money_sum("revenue").alias("revenue"),
            F.sum("active_days").alias("active_days"),
        )
    )
    mart.replace(summary_df, days=sorted(merged_days + new_days))
    return new_days
