"""Predict review ratings from comments to impute missing ratings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, lit

from forecourt.functions.text import terms
from forecourt.learning.text_regression import TextRegression

LOWEST_RATING, HIGHEST_RATING = 1, 5

MODEL = TextRegression(
    lambda: terms("comment"), buckets=2**16, penalty=0.3, per_term=True
)


def has_valid_rating() -> Column:
    return col("rating").between(LOWEST_RATING, HIGHEST_RATING)


def train_rating_model(reviews: DataFrame, path: str) -> None:
    """Train on reviews that have a comment and a valid rating, and save the model."""
    train_df = reviews.filter(col("comment").isNotNull() & has_valid_rating())
    MODEL.train(train_df, col("rating"), path)


def with_predicted_rating(reviews: DataFrame, path: str) -> DataFrame:
    """Return reviews that have a comment, with ``predicted_rating`` clamped to the rating scale.

    Predictions default to the midpoint of the scale if the training set was empty.
    """
    prediction = coalesce("prediction", lit((LOWEST_RATING + HIGHEST_RATING) / 2))
    clamped_rating = least(
        greatest(prediction, lit(LOWEST_RATING)), lit(HIGHEST_RATING)
    )
    scored_df = MODEL.score(reviews.filter(col("comment").isNotNull()), path)
    return scored_df.withColumn("predicted_rating", clamped_rating).drop("prediction")
