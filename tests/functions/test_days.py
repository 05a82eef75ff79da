import datetime

import pytest

from forecourt.functions.days import (
    Day,
    collect_load_days,
    is_after,
    is_in_days,
    is_before,
    load_date,
)
from tests.support.rows import create_df, values

DAYS = [
    Day(2023, 12, 5),
    Day(2023, 12, 31),
    Day(2024, 1, 5),
    Day(2024, 1, 31),
    Day(2024, 12, 5),
]


@pytest.fixture
def calendar(spark):
    return create_df(spark, "year int, month int, day int", DAYS)


@pytest.mark.parametrize(
    "given", ["2024-01-05", datetime.date(2024, 1, 5), Day(2024, 1, 5)]
)
def test_parse_accepts_string_date_or_day(given):
    assert str(Day.parse(given)) == "2024-01-05"


@pytest.mark.parametrize(
    "given", [None, "", "2024-1-5", "20240105", "2023-02-29", "2024-01-05 "]
)
def test_parse_rejects_invalid_execution_date(given):
    with pytest.raises(ValueError):
        Day.parse(given)


def test_day_comparisons_across_year_boundary(calendar):
    assert collect_load_days(calendar.filter(is_after(DAYS[1]))) == DAYS[2:]
    assert collect_load_days(calendar.filter(is_before(DAYS[2]))) == DAYS[:2]


@pytest.mark.parametrize("chosen", [[], DAYS[:1], DAYS[1:3]])
def test_is_in_days_matches_only_exact_dates(calendar, chosen):
    assert collect_load_days(calendar.filter(is_in_days(chosen))) == chosen


def test_load_date_is_null_for_invalid_date_parts(spark):
    days = [
        (2024, 2, 29),
        (2023, 2, 29),
        (2024, 13, 1),
        (2024, 1, 0),
        (0, 1, 1),
        (2**31 - 1, 1, 1),
    ]
    dates_df = create_df(spark, "year int, month int, day int", days).select(
        load_date().alias("date")
    )
    assert values(dates_df, "date") == [None] * 5 + [datetime.date(2024, 2, 29)]
