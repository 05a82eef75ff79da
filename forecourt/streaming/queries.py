"""Streaming jobs that replay an export, stopping and resuming between replay batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forecourt.functions.days import DAY_COLUMNS, Day, DayLike
from forecourt.plans.dashboards.panels import word_cloud
from forecourt.plans.ingest.queries import EXECUTION_DATE
from forecourt.session import run_concurrently
from forecourt.sources.database import DatabaseExport
from forecourt.sources.lake import LakeExport
from forecourt.sources.scratch import new_scratch_path
from forecourt.sources.tables import (
    CAR_MODELS,
    CUSTOMERS,
    REVIEWS,
    TRANSACTION_FACT,
    TRANSACTIONS,
)
from forecourt.sources.warehouse import Warehouse
from forecourt.streaming import live
from forecourt.streaming.feeds import stream_to_lake, stream_to_warehouse
from forecourt.streaming.inbox import Replay, run_replay


def _replay_and_read(live_table: live.LiveTable, *replays: Replay) -> DataFrame:
    run_replay(live_table.table.spark, live_table.writer, *replays)
    return live_table.table.read()


def stream_lake_ingest(
    spark: SparkSession, export: str, execution_date: DayLike = EXECUTION_DATE
) -> DataFrame:
    """Stream database transactions into the lake and return the newly added rows."""
    day = Day.parse(execution_date)
    lake_export = LakeExport(spark, export)
    target = lake_export.restore(TRANSACTIONS).table(TRANSACTIONS)
    replay = Replay(DatabaseExport(spark, export).read(TRANSACTIONS))
    is_new_day = not target.read([day]).inputFiles()
    run_replay(spark, stream_to_lake(replay.stream, target, day), replay)
    existing_ids = lake_export.read(TRANSACTIONS, [day]).select("id").distinct()
    partition_df = target.read([day])
    return (
        partition_df
        if is_new_day
        else partition_df.join(existing_ids, "id", "left_anti")
    )


def stream_transaction_warehouse(spark: SparkSession, export: str) -> DataFrame:
    """Stream lake transactions into the warehouse and return the fact table."""
    lake = LakeExport(spark, export)
    warehouse = Warehouse.fresh(spark)
    replay = Replay(lake.read(TRANSACTIONS), together=DAY_COLUMNS)
    run_replay(
        spark,
        stream_to_warehouse(replay.stream, lake, warehouse, TRANSACTION_FACT),
        replay,
    )
    return warehouse.table(TRANSACTION_FACT).read()


def stream_daily_kpis(spark: SparkSession, export: str) -> DataFrame:
    """Compute live transaction count and revenue per load day and payment method."""
    replay = Replay(LakeExport(spark, export).read(TRANSACTIONS))
    return _replay_and_read(
        live.live_kpis(replay.stream, new_scratch_path(spark, "kpis")), replay
    )


def stream_model_ratings(spark: SparkSession, export: str) -> DataFrame:
    """Compute live review count and mean rating per model name."""
    database = DatabaseExport(spark, export)
    path = new_scratch_path(spark, "ratings")
    replay = Replay(database.read(REVIEWS))
    ratings = live.live_model_ratings(replay.stream, database.read(CAR_MODELS), path)
    return _replay_and_read(ratings, replay).drop("rating_sum")


def stream_review_words(spark: SparkSession, export: str) -> DataFrame:
    """Build a word cloud for each load day from live word counts."""
    replay = Replay(LakeExport(spark, export).read(REVIEWS))
    counts_df = _replay_and_read(
        live.live_word_counts(replay.stream, new_scratch_path(spark, "words")), replay
    )
    return word_cloud(counts_df, per=DAY_COLUMNS)


def stream_customer_upsert(spark: SparkSession, export: str) -> DataFrame:
    """Upsert out-of-order customer versions and return the latest record for each customer."""
    replay = Replay(LakeExport(spark, export).read(CUSTOMERS))
    return _replay_and_read(
        live.live_customers(replay.stream, new_scratch_path(spark, "customers")), replay
    )


def stream_purchase_review_match(spark: SparkSession, export: str) -> DataFrame:
    """Match streamed purchases and reviews on customer, model and load day."""
    lake = LakeExport(spark, export)
    path = new_scratch_path(spark, "matches")
    sales, reviews = run_concurrently(
        spark, Replay, [lake.read(TRANSACTIONS), lake.read(REVIEWS)]
    )
    return _replay_and_read(
        live.live_same_day_reviews(sales.stream, reviews.stream, path), sales, reviews
    )
