"""Tests for multi-day backfills with dimensions too large to broadcast. All names are synthetic."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import input_file_name

from forecourt.functions.days import Day
from forecourt.operators.day_tasks import DayPartitioner
from forecourt.plans.warehouse.etl import JOIN_STRATEGIES, backfill
from forecourt.plans.warehouse.facts import same_day_facts
from forecourt.plans.warehouse.sql import TRANSACTION_FACTS
from forecourt.session import setting
from forecourt.sources.day_table import DayPartitionedTable
from forecourt.sources.lake import LakeExport
from forecourt.sources.tables import TRANSACTION_FACT
from tests.support.exports import FRIDAY, MONDAY, TUESDAY, make_lake_row, write_export
from tests.support.plans import get_query_plan
from tests.support.rows import assert_matches_sql, to_multiset

pytestmark = pytest.mark.usefixtures("large_plans")

parametrize_matching = pytest.mark.parametrize(
    "matching", JOIN_STRATEGIES.values(), ids=JOIN_STRATEGIES
)

QUIET_DAYS = [Day(2023, 11, day_of_month) for day_of_month in range(20, 32)]


def make_sale(day, customer_id, model_id, sale_id=0):
    return make_lake_row(day, id=sale_id, customer_id=customer_id, model_id=model_id)


def loads(entity, days, ids=range(20)):
    return [
        make_lake_row(day, id=key, **{f"{entity}_name": f"{key} on {day}"})
        for day in days
        for key in ids
    ]


@pytest.fixture
def lake_with(spark, tmp_path):
    """Return a factory for lakes with 20 sales, customers and models per day, plus any extra rows."""

    def build_lake(sales=(), customers=(), models=(), days=(*QUIET_DAYS, MONDAY)):
        base_sales = [make_sale(day, i, 19 - i, i) for day in days for i in range(20)]
        export_dir = write_export(
            tmp_path / "export",
            lake_transactions=[*base_sales, *sales],
            lake_customers=[*loads("customer", days), *customers],
            lake_car_models=[*loads("model", days), *models],
        )
        return LakeExport(spark, export_dir)

    return build_lake


@pytest.fixture
def write_plans(monkeypatch):
    """Capture the query plan of each DataFrame used to overwrite a day-partitioned table."""
    plans = []
    original_overwrite = DayPartitionedTable._overwrite

    def overwrite_spy(table, df, days):
        plans.append(get_query_plan(df))
        original_overwrite(table, df, days)

    monkeypatch.setattr(DayPartitionedTable, "_overwrite", overwrite_spy)
    return plans


def run_backfill(lake, warehouse, join_strategy):
    backfill(lake, warehouse, [TRANSACTION_FACT], join_strategy)
    return warehouse.table(TRANSACTION_FACT)


def rows_per_file(df):
    return list(Counter(df.select(input_file_name()).collect()).values())


@parametrize_matching
def test_facts_are_not_reshuffled_before_write(
    lake_with, warehouse, write_plans, matching
):
    run_backfill(lake_with(), warehouse, matching)
    [plan] = write_plans
    assert len(re.findall(r"\) Exchange\nInput .*amount#", plan)) == 2
    assert "Broadcast" not in plan


@parametrize_matching
def test_low_volume_day_writes_one_file_and_hot_key_spans_many(
    lake_with, warehouse, matching
):
    fact_table = run_backfill(
        lake_with([make_sale(MONDAY, 3, 3)] * 900), warehouse, matching
    )
    assert rows_per_file(fact_table.read(QUIET_DAYS)) == [20] * len(QUIET_DAYS)
    skewed_day_counts = rows_per_file(fact_table.read([MONDAY]))
    assert sum(skewed_day_counts) == 920 and max(skewed_day_counts) < 920 / 3


@parametrize_matching
@pytest.mark.parametrize("odd_day", [(-1, 0, 99), (2024, None, 1)], ids=str)
def test_backfill_matches_view_for_edge_case_rows(
    lake_with, warehouse, matching, odd_day
):
    keys = [None, -(2**63), 1, 2, 50, 999, 2**63 - 1]
    days = [odd_day, FRIDAY, MONDAY, TUESDAY]
    sales = [
        make_sale(day, customer_id, model_id)
        for day in days
        for customer_id in keys
        for model_id in keys
    ]
    dimension_rows = [
        make_lake_row(day, id=key)
        for day in (odd_day, MONDAY)
        for key in keys
        if key != 999
    ]
    lake = lake_with(sales * 2, customers=dimension_rows * 2, models=dimension_rows)
    actual = to_multiset(run_backfill(lake, warehouse, matching).read())
    assert actual and actual == to_multiset(matching(lake, TRANSACTION_FACT))


@parametrize_matching
@pytest.mark.parametrize(
    "sales", [[], [make_sale(MONDAY, 1, 1)]], ids=["no sales", "one sale"]
)
def test_lake_without_customers_produces_no_facts(
    lake_with, warehouse, matching, sales
):
    assert run_backfill(lake_with(sales, days=[]), warehouse, matching).read().isEmpty()


def test_facts_are_rebalanced_after_join_fan_out(lake_with, warehouse, write_plans):
    lake = lake_with(customers=[make_lake_row(MONDAY, id=3)] * 200)
    assert run_backfill(lake, warehouse, same_day_facts).read([MONDAY]).count() == 220
    assert "REBALANCE_PARTITIONS_BY_COL" in write_plans[0]


@pytest.fixture
def bulk(spark):
    """Yield rows that make a dimension too large to broadcast while its daily ID ranges still fit."""
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "20k"):
        yield [make_lake_row(Day(2020, 1, 1), id=key) for key in range(20_000)]


def test_keys_outside_daily_id_range_are_pruned_before_shuffle(
    lake_with, warehouse, bulk, monkeypatch
):
    shuffled_counts = []
    original_join = DayPartitioner.join

    def join_spy(partitioner, facts, dimension, keys):
        shuffled_counts.append(facts.count())
        return original_join(partitioner, facts, dimension, keys)

    monkeypatch.setattr(DayPartitioner, "join", join_spy)
    sales = [
        make_sale(TUESDAY, 21, 21),
        make_sale(TUESDAY, 3, 21),
        make_sale(TUESDAY, 21, 23),
        make_sale(FRIDAY, 3, 3),
    ]
    dimension_loads = (
        loads(entity, [TUESDAY], [20, 21, 22]) + bulk
        for entity in ("customer", "model")
    )
    fact_table = run_backfill(
        lake_with(sales, *dimension_loads, days=[MONDAY]), warehouse, same_day_facts
    )
    assert shuffled_counts == [21, 21] and fact_table.read().count() == 21


def test_matches_at_daily_id_range_boundaries_are_preserved(lake_with, warehouse, bulk):
    keys = [None, -(2**63), -1, 0, 19, 20, 2**53 + 1, 2**63 - 1]
    days = [FRIDAY, MONDAY, TUESDAY, (2024, None, 1)]
    sales = [
        make_sale(day, customer_id, model_id)
        for day in days
        for customer_id in keys
        for model_id in keys
    ]
    dimension_rows = [
        make_lake_row(FRIDAY, id=None),
        *(make_lake_row(TUESDAY, id=key) for key in keys),
    ]
    lake = lake_with(
        sales * 2, customers=dimension_rows + bulk, models=dimension_rows * 2 + bulk
    )
    fact_table = run_backfill(lake, warehouse, same_day_facts)
    assert_matches_sql(fact_table.read(), lake.folder, TRANSACTION_FACTS)


def test_exact_duplicates_within_daily_id_range_are_spread_across_files(
    lake_with, warehouse, bulk
):
    lake = lake_with([make_sale(MONDAY, 3, 3)] * 30_000, customers=bulk, models=bulk)
    assert (
        len(rows_per_file(run_backfill(lake, warehouse, same_day_facts).read([MONDAY])))
        > 3
    )
