"""Forecast daily workshop visits per model name."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    explode,
    floor,
    greatest,
    lit,
    sequence,
    try_divide,
)

from forecourt.functions.days import DAYS_PER_WEEK
from forecourt.functions.measures import null_to_zero
from forecourt.plans.reports.catalogue import with_model_name

HORIZON_DAYS = 28

# Exponential decay: a visit's weight halves after this many weeks.
HALF_LIFE_WEEKS = 26

# Weeks below this fraction of typical weekly visits are treated as shutdowns or mistyped dates.
MIN_OPEN_WEEK_RATIO = 0.25


def count_daily_visits(services: DataFrame, models: DataFrame) -> DataFrame:
    """Count ``visits`` per ``model_name`` and ``service_date``, excluding nulls in either."""
    joined_df = with_model_name(services, models).dropna(
        subset=["model_name", "service_date"]
    )
    return joined_df.groupBy("model_name", "service_date").agg(
        count("*").alias("visits")
    )


def forecast_visits(
    visits: DataFrame, start: datetime.date, days: int = HORIZON_DAYS
) -> DataFrame:
    """Forecast ``days`` days from ``start``, using only earlier :func:`count_daily_visits` rows.

    Data per model name is too sparse to fit separately. Fit a linear weekly trend and day-of-week
    seasonality to total visits, then allocate the forecast by each model name's recent share.
    """
    days_ahead = datediff("service_date", lit(start))
    week = floor(days_ahead / DAYS_PER_WEEK)
    history = visits.filter(days_ahead < 0).withColumn("week", week)
    weighted_visits = col("visits") * _decay_weight()

    by_weekday = history.groupBy(F.weekday("service_date")).agg(F.sum(weighted_visits))
    weekday_totals = dict(by_weekday.collect())
    total = sum(weekday_totals.values()) or 1.0
    seasonality = lit(
        [weekday_totals.get(weekday, 0.0) / total for weekday in range(DAYS_PER_WEEK)]
    )
    intercept, slope = _fit_weekly_trend(history)

    dates = sequence(lit(start), lit(start + datetime.timedelta(days - 1)))
    total_forecast = (
        greatest(intercept + slope * week, lit(0.0))
        * seasonality[F.weekday("service_date")]
    )
    return (
        history.groupBy("model_name")
        .agg((F.sum(weighted_visits) / total).alias("share"))
        .withColumn("service_date", explode(dates))
        .select(
            "model_name",
            "service_date",
            (total_forecast * col("share")).alias("forecast_visits"),
        )
    )


def with_actual_visits(forecast: DataFrame, visits: DataFrame) -> DataFrame:
    """Left join actual visit counts to the forecast, filling missing counts with 0."""
    join_keys = ["model_name", "service_date"]
    actual = null_to_zero("visits").alias("actual_visits")
    return forecast.join(visits, join_keys, "left").select(
        *join_keys, actual, "forecast_visits"
    )


def _decay_weight() -> Column:
    return F.pow(2.0, col("week") / HALF_LIFE_WEEKS)


def _fit_weekly_trend(history: DataFrame) -> tuple[float, float]:
    """Fit weekly totals by weighted least squares and return the week-0 intercept and the slope."""
    week, visits = col("week"), col("visits")
    # This unpartitioned window sees one row per week, so the date range bounds its size.
    all_weeks = Window.partitionBy()
    typical_visits = F.sum(F.pow(visits, 2)).over(all_weeks) / F.sum(visits).over(
        all_weeks
    )
    open_weeks = (
        history.groupBy(week)
        .agg(F.sum(visits).alias("visits"))
        .withColumn("typical", typical_visits)
        .filter(visits >= MIN_OPEN_WEEK_RATIO * col("typical"))
    )
    terms = (week, visits, week * week, week * visits)
    means = (
        null_to_zero(try_divide(F.sum(term * _decay_weight()), F.sum(_decay_weight())))
        for term in terms
    )
    mean_week, mean_visits, mean_square, mean_product = open_weeks.agg(*means).first()
    variance = mean_square - mean_week**2
    slope = (mean_product - mean_week * mean_visits) / variance if variance > 1 else 0.0
    return mean_visits - slope * mean_week, slope
