"""End-to-end dashboard and preview queries, plus standalone panel queries over all days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forecourt.functions.days import DayLike
from forecourt.functions.text import whole_number_text
from forecourt.operators.frames import union_with_labels
from forecourt.plans.dashboards import panels
from forecourt.plans.dashboards.dashboards import build_daily_report, open_dashboard
from forecourt.plans.dashboards.previews import (
    latest_days,
    latest_rows,
    preview,
    preview_latest_day,
    count_rows_per_day,
)
from forecourt.plans.ingest.queries import EXECUTION_DATE
from forecourt.plans.inputs import InputSource, load_facts, resolve_lake
from forecourt.plans.warehouse.etl import backfill, run_nightly
from forecourt.plans.warehouse.facts import latest_facts
from forecourt.sources.database import DatabaseExport
from forecourt.sources.lake import LakeExport
from forecourt.sources.scratch import checkpointed
from forecourt.sources.tables import (
    REVIEW_FACT,
    STAR_TABLES,
    TRANSACTION_FACT,
    TRANSACTIONS,
    Fact,
)
from forecourt.sources.warehouse import Warehouse


def _dashboard(spark: SparkSession, data: InputSource, fact: Fact) -> DataFrame:
    warehouse = Warehouse.fresh(spark)
    backfill(resolve_lake(spark, data), warehouse, [fact])
    return open_dashboard(warehouse, fact.source.name).as_table()


def _aggregate_sales(spark: SparkSession, data: InputSource, *grain: str) -> DataFrame:
    return panels.aggregate_sales(load_facts(spark, data, TRANSACTION_FACT), *grain)


def _review_facts(spark: SparkSession, data: InputSource) -> DataFrame:
    return load_facts(spark, data, REVIEW_FACT)


def transaction_dashboard(spark: SparkSession, data: InputSource) -> DataFrame:
    """Backfill the transaction fact table and return the dashboard for its latest day."""
    return _dashboard(spark, data, TRANSACTION_FACT)


def review_dashboard(spark: SparkSession, data: InputSource) -> DataFrame:
    """Backfill the review fact table and return the dashboard for its latest day."""
    return _dashboard(spark, data, REVIEW_FACT)


def source_to_dashboard(
    spark: SparkSession, export: str, execution_date: DayLike = EXECUTION_DATE
) -> DataFrame:
    """Run the nightly pipeline: four ingests, the ETL, and the daily sales and ratings report."""
    lake = LakeExport(spark, export).restore(*STAR_TABLES)
    warehouse = Warehouse.fresh(spark)
    run_nightly(DatabaseExport(spark, export), lake, warehouse, execution_date)
    return build_daily_report(warehouse, execution_date)


def notebook_preview(spark: SparkSession, export: str) -> DataFrame:
    """Return the first ten rows and the row count for the latest day of lake transactions."""
    return preview_latest_day(
        LakeExport(spark, export).restore(TRANSACTIONS).table(TRANSACTIONS)
    )


def latest_day_lookup(spark: SparkSession, data: InputSource) -> DataFrame:
    """Return each lake table's latest day under the ``newest`` and ``separate_maxima`` rules."""
    lake = resolve_lake(spark, data)
    latest_by_table = {
        table.lake_name: latest_days(lake.read(table)) for table in STAR_TABLES
    }
    return union_with_labels("table_name", latest_by_table)


def transactions_per_load_day(spark: SparkSession, data: InputSource) -> DataFrame:
    """Count the lake's transaction rows per load day."""
    return count_rows_per_day(resolve_lake(spark, data).read(TRANSACTIONS))


def latest_lake_transactions(spark: SparkSession, data: InputSource) -> DataFrame:
    """Return all lake transactions from the latest load day."""
    return latest_rows(resolve_lake(spark, data).read(TRANSACTIONS))


def transactions_at_max_date_parts(spark: SparkSession, data: InputSource) -> DataFrame:
    """Return the transactions matching the independent maxima of year, month and day.

    The result is often empty when the data crosses a month boundary.
    """
    return latest_rows(
        resolve_lake(spark, data).read(TRANSACTIONS), rule="separate_maxima"
    )


def newest_transaction_facts(spark: SparkSession, data: InputSource) -> DataFrame:
    """Return all facts from the latest non-empty day, as shown above the transaction dashboard."""
    return latest_facts(resolve_lake(spark, data), TRANSACTION_FACT)


def newest_reviews_preview(spark: SparkSession, data: InputSource) -> DataFrame:
    """Return the first ten review facts from the latest non-empty day."""
    return latest_facts(resolve_lake(spark, data), REVIEW_FACT, preview)


def kpi_totals(spark: SparkSession, data: InputSource) -> DataFrame:
    """Return revenue and transaction count over all days, as numbers and as KPI tile text."""
    return panels.sales_totals(_aggregate_sales(spark, data)).select(
        "*",
        whole_number_text("revenue").alias("revenue_text"),
        whole_number_text("transaction_count").alias("count_text"),
    )


def highest_revenue_models(spark: SparkSession, data: InputSource) -> DataFrame:
    """Return the five model names with the highest revenue over all days."""
    return panels.highest_revenue(_aggregate_sales(spark, data, "model_name"))


def lowest_revenue_models(spark: SparkSession, data: InputSource) -> DataFrame:
    """Return the five model names with the lowest revenue over all days."""
    return panels.lowest_revenue(_aggregate_sales(spark, data, "model_name"))


def most_sold_models(spark: SparkSession, data: InputSource) -> DataFrame:
    """Return the ten model names with the most transactions over all days."""
    return panels.most_sold(_aggregate_sales(spark, data, "model_name"))


def model_revenue_shares(spark: SparkSession, data: InputSource) -> DataFrame:
    """Return each model name's percentage of revenue over all days."""
    return panels.revenue_shares(
        checkpointed(_aggregate_sales(spark, data, "model_name"))
    )


def payment_method_share(spark: SparkSession, data: InputSource) -> DataFrame:
    """Return each payment method's percentage of transactions over all days."""
    return panels.payment_shares(
        checkpointed(_aggregate_sales(spark, data, "payment_method"))
    )


def rating_share(spark: SparkSession, data: InputSource) -> DataFrame:
    """Return each rating's percentage of reviews over all days."""
    return panels.rating_shares(_review_facts(spark, data))


def best_rated_models(spark: SparkSession, data: InputSource) -> DataFrame:
    """Return the five model names with the highest mean rating over all days."""
    return panels.best_rated(_review_facts(spark, data))


def worst_rated_models(spark: SparkSession, data: InputSource) -> DataFrame:
    """Return the five model names with the lowest mean rating over all days."""
    return panels.worst_rated(_review_facts(spark, data))


def review_word_cloud(spark: SparkSession, data: InputSource) -> DataFrame:
    """Return the 50 most frequent words in reviews over all days."""
    return panels.word_cloud(panels.word_counts(_review_facts(spark, data)))
