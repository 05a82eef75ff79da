"""Tests for reports, using small synthetic datasets and hand-computed expected values."""

from datetime import date
from decimal import Decimal

from forecourt.plans.quality.queries import load_drift_monitor
from forecourt.plans.reports import queries as reports
from tests.support.exports import FRIDAY, MONDAY, TUESDAY, make_lake_row, write_export
from tests.support.rows import to_multiset


def make_january_row(day, **columns):
    return make_lake_row((2024, 1, day), **columns)


def test_previous_month_rank_spans_year_boundary_but_not_missing_months(
    spark, tmp_path
):
    march = (2024, 3, 1)
    sales = {FRIDAY: [1, 2, 2, 3], MONDAY: [1, 1, 2, 3], march: [1]}
    names = {1: "Orla", 2: None, 3: "Pim"}
    export = write_export(
        tmp_path,
        lake_customers=[make_lake_row(day, id=1) for day in sales],
        lake_car_models=[
            make_lake_row(day, id=n, model_name=names[n])
            for day in sales
            for n in names
        ],
        lake_transactions=[
            make_lake_row(day, id=1, customer_id=1, model_id=n)
            for day in sales
            for n in sales[day]
        ],
    )
    assert to_multiset(reports.monthly_top_models(spark, export)) == to_multiset(
        [
            (2023, 12, 1, None, 2, None),
            (2023, 12, 2, "Orla", 1, None),
            (2023, 12, 3, "Pim", 1, None),
            (2024, 1, 1, "Orla", 2, 2),
            (2024, 1, 2, "Pim", 1, 3),
            (2024, 1, 3, None, 1, 1),
            (2024, 3, 1, "Orla", 1, None),
        ]
    )


def test_median_cost_is_interpolated_for_even_counts(spark, tmp_path):
    visits = [(1, date(2024, 1, 31), cost) for cost in (-10, 50, 61, 500, None)]
    visits += [(1, date(2024, 2, 1), cost) for cost in (70, 70, 90)] + [(9, None, None)]
    export = write_export(
        tmp_path,
        src_car_models=[(1, "Orla")],
        src_service_history=[
            (n, model_id, service_date, "", cost and Decimal(cost))
            for n, (model_id, service_date, cost) in enumerate(visits)
        ],
    )
    assert to_multiset(reports.service_cost_by_month(spark, export)) == to_multiset(
        [
            ("Orla", date(2024, 1, 1), 5, 601, 55.5),
            ("Orla", date(2024, 2, 1), 3, 230, 70.0),
            (None, None, 1, None, None),
        ]
    )


def test_rolling_revenue_uses_seven_calendar_days_and_ignores_reloads(spark, tmp_path):
    sales = [(1, 1, 10), (1, 1, 10), (7, 1, 10), (7, 2, 20), (8, 3, None), (15, 4, 40)]
    rows = [
        make_january_row(day, id=n, model_id=1, amount=amount and Decimal(amount))
        for day, n, amount in sales
    ]
    export = write_export(
        tmp_path,
        lake_transactions=[*rows, make_lake_row((2024, 2, 30), id=5, model_id=1)],
    )
    assert to_multiset(reports.rolling_model_revenue(spark, export)) == to_multiset(
        [
            (1, date(2024, 1, 1), 1, 10, 1, 10),
            (1, date(2024, 1, 7), 1, 20, 2, 30),
            (1, date(2024, 1, 8), 1, 0, 2, 20),
            (1, date(2024, 1, 15), 1, 40, 1, 40),
        ]
    )


def test_cube_distinguishes_null_values_from_subtotals(spark, tmp_path):
    sales = [
        (1, 7, 1, Decimal(10), "Cash", "service"),
        (2, 7, 9, None, "Cash", "service"),
    ]
    export = write_export(
        tmp_path, src_car_models=[(1, "Orla")], src_transactions=sales
    )
    assert to_multiset(reports.revenue_cube(spark, export)) == to_multiset(
        [
            (0, "Orla", "Cash", "service", 1, 10, 1),
            (0, None, "Cash", "service", 1, None, 1),
            (1, "Orla", "Cash", None, 1, 10, 1),
            (1, None, "Cash", None, 1, None, 1),
            (2, "Orla", None, "service", 1, 10, 1),
            (2, None, None, "service", 1, None, 1),
            (3, "Orla", None, None, 1, 10, 1),
            (3, None, None, None, 1, None, 1),
            (4, None, "Cash", "service", 2, 10, 1),
            (5, None, "Cash", None, 2, 10, 1),
            (6, None, None, "service", 2, 10, 1),
            (7, None, None, None, 2, 10, 1),
        ]
    )


def test_verified_reviews_count_distinct_purchases_on_or_before_review_date(
    spark, tmp_path
):
    transactions = [
        (MONDAY, 1, 7, "purchase"),
        (TUESDAY, 1, 7, "purchase"),
        (TUESDAY, 2, 7, "purchase"),
    ]
    transactions += [(FRIDAY, 3, 7, "Purchase"), (FRIDAY, 4, None, "purchase")]
    reviews = [(FRIDAY, 1, 7), (MONDAY, 2, 7), (TUESDAY, 3, 7), (TUESDAY, 4, None)]
    export = write_export(
        tmp_path,
        lake_transactions=[
            make_lake_row(
                day,
                id=n,
                customer_id=customer,
                model_id=1,
                transaction_type=transaction_type,
            )
            for day, n, customer, transaction_type in transactions
        ],
        lake_reviews=[
            make_lake_row(day, id=n, customer_id=customer, model_id=1, rating=5)
            for day, n, customer in reviews
        ],
    )
    assert to_multiset(reports.verified_reviews(spark, export)) == to_multiset(
        [
            (1, 7, 1, 5, *FRIDAY, 0, False),
            (2, 7, 1, 5, *MONDAY, 1, True),
            (3, 7, 1, 5, *TUESDAY, 2, True),
            (4, None, 1, 5, *TUESDAY, 0, False),
        ]
    )


def test_cohorts_start_on_monday_and_retention_ignores_reloads(spark, tmp_path):
    transactions = [
        (1, 1, 1),
        (7, 2, 2),
        (7, 3, 2),
        (8, 4, 3),
        (8, 1, 1),
        (21, 5, 2),
        (21, 6, None),
    ]
    rows = [
        make_january_row(day, id=n, customer_id=customer)
        for day, n, customer in transactions
    ]
    export = write_export(tmp_path, lake_transactions=rows)
    assert to_multiset(reports.customer_cohort_retention(spark, export)) == to_multiset(
        [
            (date(2024, 1, 1), 0, 2, 2, 100.0),
            (date(2024, 1, 1), 2, 1, 2, 50.0),
            (date(2024, 1, 8), 0, 1, 1, 100.0),
        ]
    )


def test_duplicated_load_causes_only_volume_drift(spark, tmp_path):
    baseline = [(Decimal(10), "Cash"), (Decimal(20), None)]
    loads = {
        1: baseline,
        2: baseline * 2,
        9: [(Decimal(20), "cash")] * 3,
        10: [(None, "Cash")] * 3,
    }
    rows = [
        make_january_row(day, id=1, amount=amount, payment_method=method)
        for day, payments in loads.items()
        for amount, method in payments
    ]
    export = write_export(tmp_path, lake_transactions=rows)
    assert to_multiset(load_drift_monitor(spark, export)) == to_multiset(
        [
            (2024, 1, 1, 2, None, None, None),
            (2024, 1, 2, 4, 2.0, 0.0, 0.0),
            (2024, 1, 9, 3, 1.0, 0.5, 1.0),
            (2024, 1, 10, 3, 1.0, None, 2 / 3),
        ]
    )
