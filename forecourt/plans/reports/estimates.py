"""Approximate metrics from single-pass sketches with bounded memory and known error."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
)

from forecourt.functions.days import DAY_COLUMNS
from forecourt.functions.measures import null_to_zero
from forecourt.functions.text import words
from forecourt.operators.frames import union_with_labels
from forecourt.operators.sketches import frequent_values
from forecourt.plans.reports.catalogue import with_model_name
from forecourt.sources.keyed_table import KeyedTable

# 2^14 HyperLogLog registers: at most 16 KB per day, with a standard error of 0.8 percent.
REGISTER_BITS = 14

PERCENTILES = (25, 50, 75, 95, 99)

# The relative rank error of each quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

FREQUENT_WORD_MIN_SHARE = 0.002


def sketch_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table at ``path`` for upserting :func:`daily_customer_sketches` by day."""
    schema = "year int, month int, day int, row_count bigint, customers binary"
    return KeyedTable(spark, path, schema, DAY_COLUMNS)


def daily_customer_sketches(lake_transactions: DataFrame) -> DataFrame:
    """Compute a row count and mergeable HLL sketch of non-null customer IDs per load day."""
    return (
        lake_transactions.filter(col("customer_id").isNotNull())
        .groupBy(*DAY_COLUMNS)
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg("customer_id", REGISTER_BITS).alias("customers"),
        )
    )


def customer_estimates(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers per day, per month and overall by merging daily sketches."""
    keys_by_period = {"day": DAY_COLUMNS, "month": DAY_COLUMNS[:2], "all": ()}
    agg_exprs = (
        null_to_zero(F.sum("row_count")).alias("row_count"),
        hll_sketch_estimate(hll_union_agg("customers")).alias("customer_estimate"),
    )
    estimates = {
        period: sketches.groupBy(*keys).agg(*agg_exprs)
        for period, keys in keys_by_period.items()
    }
    return union_with_labels("period", estimates)


def amount_quantiles(
    transactions: DataFrame, models: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute approximate amount percentiles per model name, without interpolation."""
    fractions = [percentile / 100 for percentile in percentiles]
    return (
        with_model_name(transactions.filter(col("amount").isNotNull()), models)
        .groupBy("model_name")
        .agg(
            count("*").alias("amount_count"),
            percentile_approx("amount", fractions, QUANTILE_ACCURACY).alias("amount"),
        )
        .withColumn("pct", lit(list(percentiles)))
        .select("model_name", "amount_count", inline(arrays_zip("pct", "amount")))
        .select("model_name", "pct", "amount_count", "amount")
    )


def frequent_words(
    reviews: DataFrame, min_share: float = FREQUENT_WORD_MIN_SHARE
) -> DataFrame:
    """Find words with at least ``min_share`` of all tokens without counting the full vocabulary."""
    tokens = reviews.select(explode(words("comment")).alias("word"))
    heavy_hitters = frequent_values(tokens, col("word"), min_share)
    return heavy_hitters.toDF("word", "frequency_estimate", "total_words")
