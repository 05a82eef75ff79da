"""Customer reports. Inputs may be heavily skewed towards a single walk-in account."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, datediff, struct

from forecourt.functions.days import DAYS_PER_WEEK, load_date, week_start_date
from forecourt.functions.measures import (
    MONEY_TOTAL_TYPE,
    money_sum,
    null_to_zero,
    percent,
)
from forecourt.operators.sequences import Sequences, position, previous_row, running_sum
from forecourt.operators.versions import keep_earliest_loads


def summary(
    customers: DataFrame, transactions: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Summarize spending, distinct models, most used payment method and reviews per customer."""
    spending = transactions.groupBy("customer_id").agg(
        count("*").alias("transaction_count"),
        money_sum("amount").alias("total_spent"),
        count_distinct("model_id").alias("model_count"),
    )
    most_used_method = F.min(struct(-col("count"), "payment_method"))["payment_method"]
    payment_preferences = (
        transactions.filter(col("payment_method").isNotNull())
        .groupBy("customer_id", "payment_method")
        .count()
        .groupBy("customer_id")
        .agg(most_used_method.alias("usual_payment_method"))
    )
    review_stats = reviews.groupBy("customer_id").agg(
        count("*").alias("review_count"), avg("rating").alias("avg_rating")
    )
    return (
        customers.withColumnRenamed("id", "customer_id")
        .join(spending, "customer_id", "left")
        .join(payment_preferences, "customer_id", "left")
        .join(review_stats, "customer_id", "left")
        .select(
            "customer_id",
            "customer_name",
            null_to_zero("transaction_count").alias("transaction_count"),
            "total_spent",
            null_to_zero("model_count").alias("model_count"),
            "usual_payment_method",
            null_to_zero("review_count").alias("review_count"),
            "avg_rating",
        )
    )


def account_statements(transactions: DataFrame) -> DataFrame:
    """Return transactions with per-customer visit number, previous ID and running total."""
    payments = transactions.select("id", "customer_id", "amount")
    visits = Sequences.by_id(payments, "customer_id", "id").with_columns(
        visit_number=position(),
        previous=previous_row("id"),
        running_spent=running_sum(col("amount")),
    )
    return visits.rows.select(
        col("id").alias("transaction_id"),
        "customer_id",
        "amount",
        "visit_number",
        col("previous.id").alias("previous_id"),
        col("running_spent").cast(MONEY_TOTAL_TYPE),
    )


def cohort_retention(lake_transactions: DataFrame) -> DataFrame:
    """Compute weekly retention for customer cohorts defined by first active week.

    Transactions are attributed to their first load date, so reloads do not count as new activity.
    """
    active_weeks = (
        keep_earliest_loads(lake_transactions)
        .select("customer_id", week_start_date(load_date()).alias("week"))
        .dropna()
        .distinct()
    )
    weeks_since = (datediff("week", "cohort_week") / DAYS_PER_WEEK).cast("int")
    # Every customer is active in their first week, so the maximum count equals the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_week"))
    first_week = F.min("week").over(Window.partitionBy("customer_id"))
    return (
        active_weeks.withColumn("cohort_week", first_week)
        .groupBy("cohort_week", weeks_since.alias("weeks_since"))
        .agg(count("*").alias("active_customers"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("pct", percent(col("active_customers"), col("cohort_size")))
    )
