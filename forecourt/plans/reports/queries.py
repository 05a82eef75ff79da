"""Query entry points that connect each report to its input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forecourt.plans.dashboards import panels
from forecourt.plans.inputs import (
    InputSource,
    resolve_database,
    load_facts,
    resolve_lake,
)
from forecourt.plans.reports import catalogue, customers, estimates, reviews, sales
from forecourt.sources.scratch import new_scratch_path
from forecourt.sources.tables import (
    CAR_MODELS,
    CUSTOMERS,
    REVIEW_FACT,
    REVIEWS,
    SERVICE_HISTORY,
    TRANSACTION_FACT,
    TRANSACTIONS,
)


def daily_kpi_history(spark: SparkSession, data: InputSource) -> DataFrame:
    """Return revenue, transaction count and running revenue for each warehouse day."""
    return sales.kpi_history(load_facts(spark, data, TRANSACTION_FACT))


def daily_revenue_leaders(spark: SparkSession, data: InputSource) -> DataFrame:
    """Return the top and bottom five model names by revenue for each day."""
    return sales.revenue_leaders_by_day(load_facts(spark, data, TRANSACTION_FACT))


def revenue_share_by_model(spark: SparkSession, data: InputSource) -> DataFrame:
    """Rank all model names by revenue, with individual and cumulative shares."""
    return sales.revenue_concentration(load_facts(spark, data, TRANSACTION_FACT))


def payment_mix_by_day(spark: SparkSession, data: InputSource) -> DataFrame:
    """Return each payment method's share of daily transactions."""
    return sales.payment_mix(load_facts(spark, data, TRANSACTION_FACT))


def monthly_top_models(spark: SparkSession, data: InputSource) -> DataFrame:
    """Return each month's ten best-selling model names with their previous month's rank."""
    return sales.most_sold_by_month(load_facts(spark, data, TRANSACTION_FACT))


def rating_share_by_model(spark: SparkSession, data: InputSource) -> DataFrame:
    """Return the rating distribution for each model name."""
    facts = load_facts(spark, data, REVIEW_FACT)
    return panels.rating_shares(facts, per=["model_name"])


def monthly_rating_leaders(spark: SparkSession, data: InputSource) -> DataFrame:
    """Return the top and bottom five model names by average rating for each month."""
    return reviews.rating_leaders_by_month(load_facts(spark, data, REVIEW_FACT))


def review_word_frequencies(spark: SparkSession, data: InputSource) -> DataFrame:
    """Return the complete word frequency table for reviews in the warehouse."""
    return reviews.vocabulary(load_facts(spark, data, REVIEW_FACT))


def top_words_by_model(spark: SparkSession, data: InputSource) -> DataFrame:
    """Return word cloud data for each model name."""
    facts = load_facts(spark, data, REVIEW_FACT)
    group_keys = ["model_name"]
    return panels.word_cloud(panels.word_counts(facts, group_keys), group_keys)


def verified_reviews(spark: SparkSession, data: InputSource) -> DataFrame:
    """Flag whether each review's author had purchased the model as of the review's load day."""
    lake = resolve_lake(spark, data)
    return reviews.with_prior_purchases(lake.read(REVIEWS), lake.read(TRANSACTIONS))


def revenue_cube(spark: SparkSession, data: InputSource) -> DataFrame:
    """Aggregate sales by model name, payment method and transaction type, with all subtotals."""
    database = resolve_database(spark, data)
    return catalogue.sales_cube(database.read(TRANSACTIONS), database.read(CAR_MODELS))


def model_scorecard(spark: SparkSession, data: InputSource) -> DataFrame:
    """Summarize list price, sales, ratings and service cost per model name."""
    tables = (CAR_MODELS, TRANSACTIONS, REVIEWS, SERVICE_HISTORY)
    return catalogue.scorecard(*map(resolve_database(spark, data).read, tables))


def service_cost_by_month(spark: SparkSession, data: InputSource) -> DataFrame:
    """Return service count, total cost and median cost per model name and month."""
    database = resolve_database(spark, data)
    return catalogue.monthly_service_costs(
        database.read(SERVICE_HISTORY), database.read(CAR_MODELS)
    )


def rolling_model_revenue(spark: SparkSession, data: InputSource) -> DataFrame:
    """Return daily and rolling seven-day revenue per model."""
    return catalogue.rolling_revenue(resolve_lake(spark, data).read(TRANSACTIONS))


def models_bought_together(spark: SparkSession, data: InputSource) -> DataFrame:
    """Return pairs of model names with common buyers, and the lift of each pair."""
    database = resolve_database(spark, data)
    return catalogue.bought_together(
        database.read(TRANSACTIONS), database.read(CAR_MODELS)
    )


def customer_summary(spark: SparkSession, data: InputSource) -> DataFrame:
    """Summarize spending, distinct models, most used payment method and reviews per customer."""
    tables = (CUSTOMERS, TRANSACTIONS, REVIEWS)
    return customers.summary(*map(resolve_database(spark, data).read, tables))


def customer_running_spend(spark: SparkSession, data: InputSource) -> DataFrame:
    """Return transactions with per-customer visit number and running total."""
    return customers.account_statements(
        resolve_database(spark, data).read(TRANSACTIONS)
    )


def customer_cohort_retention(spark: SparkSession, data: InputSource) -> DataFrame:
    """Return weekly retention for customer cohorts defined by first active week."""
    return customers.cohort_retention(resolve_lake(spark, data).read(TRANSACTIONS))


def approx_distinct_customers(spark: SparkSession, data: InputSource) -> DataFrame:
    """Store daily sketches and estimate distinct customers per day, per month and overall."""
    sketches = estimates.sketch_table(spark, new_scratch_path(spark, "sketches"))
    sketches.upsert(
        estimates.daily_customer_sketches(resolve_lake(spark, data).read(TRANSACTIONS))
    )
    return estimates.customer_estimates(sketches.read())


def approx_amount_quantiles(spark: SparkSession, data: InputSource) -> DataFrame:
    """Estimate quartiles and upper percentiles of transaction amounts per model name."""
    database = resolve_database(spark, data)
    return estimates.amount_quantiles(
        database.read(TRANSACTIONS), database.read(CAR_MODELS)
    )


def approx_frequent_words(spark: SparkSession, data: InputSource) -> DataFrame:
    """Estimate the most frequent words in lake reviews using a sketch."""
    return estimates.frequent_words(resolve_lake(spark, data).read(REVIEWS))
