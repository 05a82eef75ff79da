import datetime

import numpy as np
import pytest

from forecourt.learning.forecasts import forecast_visits
from forecourt.learning.queries import service_demand_forecast
from tests.support.rows import assert_matches_sql, create_df, run_sql, values

FORECAST_START = datetime.date(2024, 1, 15)

VISITS_SQL = """
SELECT model_name, service_date
FROM src_service_history s JOIN src_car_models m ON m.id = s.model_id WHERE model_name IS NOT NULL
"""

ACTUAL_VISITS_SQL = f"""
WITH visits AS ({VISITS_SQL}), wanted AS (
    SELECT model_name, DATE '{FORECAST_START}' + unnest(range(28))::INTEGER AS service_date
    FROM (SELECT DISTINCT model_name FROM visits WHERE service_date < DATE '{FORECAST_START}')
)
SELECT model_name, service_date, count(visits.model_name) AS actual_visits
FROM wanted LEFT JOIN visits USING (model_name, service_date) GROUP BY ALL
"""

RECENT_DAILY_MEAN_SQL = f"""
SELECT count(*) / 28 FROM ({VISITS_SQL}) WHERE DATE '{FORECAST_START}' - service_date BETWEEN 1 AND 28
"""


def test_forecast_covers_four_weeks_per_known_model(spark, export):
    forecast_df = service_demand_forecast(spark, export)
    assert_matches_sql(forecast_df.drop("forecast_visits"), export, ACTUAL_VISITS_SQL)
    assert all(
        0 <= visits < np.inf for visits in values(forecast_df, "forecast_visits")
    )


def test_forecast_error_is_at_most_half_of_constant_baseline(spark, large_export):
    forecast_pdf = service_demand_forecast(spark, large_export).toPandas()
    daily_totals = forecast_pdf.groupby("service_date")[
        ["actual_visits", "forecast_visits"]
    ].sum()
    [(baseline,)] = run_sql(large_export, RECENT_DAILY_MEAN_SQL).fetchall()
    error = np.linalg.norm(daily_totals.actual_visits - daily_totals.forecast_visits)
    assert error <= 0.5 * np.linalg.norm(daily_totals.actual_visits - baseline)


def test_forecast_follows_weekly_seasonality_despite_outlier_and_future_dates(spark):
    pattern = [30, 20, 20, 20, 40, 10, 0]
    history = [
        ("Orla", FORECAST_START + datetime.timedelta(n), pattern[n % 7])
        for n in range(-70, 0)
    ]
    outliers = [
        ("Orla", datetime.date(1970, 1, 1), 900),
        ("Orla", FORECAST_START, 9000),
    ]
    visits_df = create_df(
        spark, "model_name string, service_date date, visits bigint", history + outliers
    )
    forecast = (
        forecast_visits(visits_df, FORECAST_START).orderBy("service_date").collect()
    )
    assert [row.forecast_visits for row in forecast] == pytest.approx(
        pattern * 4, abs=0.01
    )
