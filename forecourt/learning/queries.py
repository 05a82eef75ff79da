"""Queries that train and apply ML models, saving them to the shared scratch directory."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from forecourt.functions.days import Day, DayLike
from forecourt.learning.forecasts import (
    count_daily_visits,
    forecast_visits,
    with_actual_visits,
)
from forecourt.learning.prices import has_price, train_price_model, with_estimated_price
from forecourt.learning.ratings import (
    has_valid_rating,
    train_rating_model,
    with_predicted_rating,
)
from forecourt.learning.recommendations import recommend
from forecourt.learning.segments import Segmentation, build_customer_features
from forecourt.learning.switches import compute_switch_pagerank
from forecourt.learning.text_regression import is_held_out, subset
from forecourt.learning.topics import aggregate_topic_ratings
from forecourt.plans.inputs import InputSource, resolve_database
from forecourt.plans.reports.catalogue import purchases_with_model_name
from forecourt.sources.scratch import checkpointed, new_scratch_path, written
from forecourt.sources.tables import CAR_MODELS, REVIEWS, SERVICE_HISTORY, TRANSACTIONS

FORECAST_START = "2024-01-15"


def rating_from_comment(spark: SparkSession, data: InputSource) -> DataFrame:
    """Predict each review's rating from its comment, training on the ``train`` subset."""
    reviews = resolve_database(spark, data).read(REVIEWS)
    path = new_scratch_path(spark, "rating-model")
    train_rating_model(reviews.filter(~is_held_out()), path)
    return with_predicted_rating(reviews, path).select(
        col("id").alias("review_id"),
        subset(has_valid_rating(), "unrated").alias("subset"),
        "rating",
        "predicted_rating",
    )


def model_price_estimate(spark: SparkSession, data: InputSource) -> DataFrame:
    """Estimate each car model's list price, training on the ``train`` subset."""
    models = resolve_database(spark, data).read(CAR_MODELS)
    path = new_scratch_path(spark, "price-model")
    train_price_model(models.filter(~is_held_out()), path)
    return with_estimated_price(models, path).select(
        col("id").alias("model_id"),
        subset(has_price(), "unpriced").alias("subset"),
        "price",
        "estimated_price",
    )


def model_recommendations(spark: SparkSession, data: InputSource) -> DataFrame:
    """Recommend and save five new model names per buyer, excluding held-out purchases."""
    database = resolve_database(spark, data)
    purchases = purchases_with_model_name(
        database.read(TRANSACTIONS), database.read(CAR_MODELS)
    )
    return written(
        recommend(purchases.filter(~is_held_out())),
        new_scratch_path(spark, "recommendations"),
    )


def customer_segments(spark: SparkSession, data: InputSource) -> DataFrame:
    """Cluster customers into five segments, and save the scaling parameters and centroids."""
    features = checkpointed(
        build_customer_features(resolve_database(spark, data).read(TRANSACTIONS))
    )
    segmentation = Segmentation.learn(features)
    segmentation.save(spark, new_scratch_path(spark, "segments"))
    return segmentation.assign(features)


def service_demand_forecast(
    spark: SparkSession, data: InputSource, start: DayLike = FORECAST_START
) -> DataFrame:
    """Forecast four weeks of workshop visits per model name, alongside the actual counts."""
    database = resolve_database(spark, data)
    visits = checkpointed(
        count_daily_visits(database.read(SERVICE_HISTORY), database.read(CAR_MODELS))
    )
    return with_actual_visits(
        forecast_visits(visits, datetime.date(*Day.parse(start))), visits
    )


def model_switch_rank(spark: SparkSession, data: InputSource) -> DataFrame:
    """Rank car models by PageRank over customers' switches between consecutive purchases."""
    return compute_switch_pagerank(resolve_database(spark, data).read(TRANSACTIONS))


def review_topics(spark: SparkSession, data: InputSource) -> DataFrame:
    """Extract review topics and show which are associated with low ratings per model name."""
    database = resolve_database(spark, data)
    return aggregate_topic_ratings(database.read(REVIEWS), database.read(CAR_MODELS))
