"""Estimate list prices from names and specifications, for imputation and outlier detection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat_ws,
    exp,
    greatest,
    least,
    lit,
    log,
    when,
)

from forecourt.functions.text import terms
from forecourt.learning.text_regression import TextRegression

# The minimum and maximum positive values that the price column can hold.
LEAST_PRICE, GREATEST_PRICE = 0.01, 99_999_999.99


def _features() -> Column:
    return array_distinct(terms(concat_ws(" ", "model_name", "specifications")))


MODEL = TextRegression(_features, buckets=2**16, penalty=0.005)


def has_price() -> Column:
    return col("price") > 0


def train_price_model(models: DataFrame, path: str) -> None:
    """Train on car models with a positive price and save the fitted model.

    Brand, body and trim have multiplicative effects on price, so the target is log price.
    """
    MODEL.train(models.filter(has_price()), log("price"), path)


def with_estimated_price(models: DataFrame, path: str) -> DataFrame:
    """Add a positive ``estimated_price`` to ``models``, or null if the training set was empty."""
    clamped_price = least(
        greatest(exp("prediction"), lit(LEAST_PRICE)), lit(GREATEST_PRICE)
    )
    estimate = when(col("prediction").isNotNull(), clamped_price)
    return (
        MODEL.score(models, path)
        .withColumn("estimated_price", estimate)
        .drop("prediction")
    )
