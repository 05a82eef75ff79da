"""Transaction dashboard metrics over time, from transaction facts weighted by ``copies``."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from forecourt.functions.days import DAY_COLUMNS
from forecourt.functions.measures import MONEY_TOTAL_TYPE, fact_count, percent, revenue
from forecourt.functions.text import whole_number_text
from forecourt.operators.ranking import get_top_and_bottom_n, with_percent_of_total
from forecourt.operators.sequences import Sequences, position, running_sum, sequence_sum
from forecourt.plans.dashboards.panels import TOP_N, MOST_SOLD_COUNT, model_name_order


def kpi_history(facts: DataFrame) -> DataFrame:
    """Compute daily revenue, transaction count, running revenue and formatted KPI tile text."""
    daily_totals = facts.groupBy(*DAY_COLUMNS).agg(
        revenue().alias("revenue"), fact_count().alias("transaction_count")
    )
    # An unpartitioned window is safe here because the input has only one row per day.
    running_window = Window.orderBy(*DAY_COLUMNS)
    return daily_totals.select(
        "*",
        F.sum("revenue")
        .over(running_window)
        .cast(MONEY_TOTAL_TYPE)
        .alias("running_revenue"),
        whole_number_text("revenue").alias("revenue_text"),
        whole_number_text("transaction_count").alias("count_text"),
    )


def revenue_leaders_by_day(facts: DataFrame, n: int = TOP_N) -> DataFrame:
    """Return the top and bottom ``n`` model names by revenue for each day."""
    totals = facts.groupBy(*DAY_COLUMNS, "model_name").agg(revenue().alias("revenue"))
    ranked = get_top_and_bottom_n(
        totals, "revenue", [model_name_order()], n, per=DAY_COLUMNS
    )
    return ranked.select(*DAY_COLUMNS, "side", "place", "model_name", "revenue")


def revenue_concentration(facts: DataFrame) -> DataFrame:
    """Rank all model names by descending revenue, with individual and cumulative shares."""
    totals = facts.groupBy("model_name").agg(revenue().alias("revenue"))
    model_revenue = col("revenue")
    total_revenue = col("whole")
    ranking = Sequences.by_value(
        totals, -model_revenue, [model_name_order()]
    ).with_columns(
        place=position(),
        so_far=running_sum(model_revenue),
        whole=sequence_sum(model_revenue),
    )
    return ranking.rows.select(
        "model_name",
        col("place").cast("int"),
        "revenue",
        percent(model_revenue, total_revenue).alias("pct"),
        when(model_revenue.isNotNull(), percent(col("so_far"), total_revenue)).alias(
            "cumulative_pct"
        ),
    )


def payment_mix(facts: DataFrame) -> DataFrame:
    """Compute each payment method's share of daily transactions."""
    counts = facts.groupBy(*DAY_COLUMNS, "payment_method").agg(
        fact_count().alias("transaction_count")
    )
    return with_percent_of_total(counts, "transaction_count", per=DAY_COLUMNS)


def most_sold_by_month(facts: DataFrame, n: int = MOST_SOLD_COUNT) -> DataFrame:
    """Return each month's ``n`` best-selling model names with their previous month's rank.

    The previous rank is included even if it was outside the top ``n``.
    """
    month_keys = ["year", "month"]
    counts = facts.groupBy(*month_keys, "model_name").agg(
        fact_count().alias("transaction_count")
    )
    ranking = Sequences.by_value(
        counts, -col("transaction_count"), [model_name_order()], per=month_keys
    )
    month_index = col("year").cast("long") * 12 + col("month")
    previous_month_window = (
        Window.partitionBy("model_name").orderBy(month_index).rangeBetween(-1, -1)
    )
    return (
        ranking.with_columns(place=position())
        .rows.withColumn("place", col("place").cast("int"))
        .withColumn("previous_place", F.max("place").over(previous_month_window))
        .filter(col("place") <= n)
        .select(
            *month_keys, "place", "model_name", "transaction_count", "previous_place"
        )
    )
