"""Tests for physical plan properties that determine how jobs scale to large tables."""

import re
from unittest.mock import Mock

import pytest

from forecourt.functions.days import Day, is_in_days
from forecourt.operators import skew
from forecourt.plans.dashboards import queries as dashboards
from forecourt.plans.inputs import Inputs
from forecourt.plans.quality import queries as quality
from forecourt.plans.reports import queries as reports
from forecourt.plans.warehouse import queries as warehouse
from forecourt.plans.warehouse.audit import find_dropped_facts
from forecourt.plans.warehouse.facts import as_of_facts
from forecourt.session import setting
from forecourt.sources.lake import LakeExport
from forecourt.sources.tables import STAR_TABLES, TRANSACTION_FACT, TRANSACTIONS
from tests.support.plans import get_query_plan
from tests.support.rows import by_name

pytestmark = pytest.mark.usefixtures("large_plans")


@pytest.fixture(scope="module")
def stored(spark, awkward_export, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("lake"))
    return LakeExport(spark, awkward_export).restore(*STAR_TABLES, root=root)


def get_scanned_columns(df):
    schemas = re.findall(r"ReadSchema: struct<(.*)>", get_query_plan(df))
    return set(re.findall(r"(\w+):", ",".join(schemas))) - {"_tmp_metadata_row_index"}


def test_salting_preserves_column_pruning(spark, stored):
    top_models_df = dashboards.highest_revenue_models(spark, Inputs(lake=stored))
    assert "_salt" in get_query_plan(top_models_df)
    assert get_scanned_columns(top_models_df) == {
        "id",
        "customer_id",
        "model_id",
        "amount",
        "model_name",
    }


def test_day_filter_is_pushed_through_salted_joins_to_all_scans(spark, stored):
    facts_df = warehouse.transaction_warehouse(spark, Inputs(lake=stored))
    plan = get_query_plan(
        facts_df.filter(is_in_days([Day(2024, 2, 10)], TRANSACTION_FACT.day_columns))
    )
    assert "_salt" in plan
    assert len(re.findall(r"PartitionFilters: .*\(day#\d+ = 10\)", plan)) == 3


def test_single_scan_detects_hot_keys_for_both_joins(spark, stored, monkeypatch):
    frequent_values_spy = Mock(wraps=skew.frequent_values)
    monkeypatch.setattr(skew, "frequent_values", frequent_values_spy)
    dashboards.kpi_totals(spark, Inputs(lake=stored))
    assert frequent_values_spy.call_count == 1


@pytest.mark.parametrize(
    "query",
    [dashboards.newest_transaction_facts, dashboards.newest_reviews_preview],
    ids=by_name,
)
def test_latest_day_joins_are_not_recomputed(spark, stored, query):
    facts_df = query(spark, Inputs(lake=stored))
    assert facts_df.count() > 0 and "Join" not in get_query_plan(facts_df)


def test_chained_windows_scan_table_once(spark, awkward_export):
    with setting(spark, "spark.sql.maxMetadataStringLength", "1000"):
        plan = get_query_plan(
            quality.double_entered_transactions(spark, awkward_export)
        )
    assert len(re.findall(r"Location: .*src_transactions", plan)) == 1


def test_daily_row_counts_scan_no_data_columns(spark, stored):
    assert (
        get_scanned_columns(
            dashboards.transactions_per_load_day(spark, Inputs(lake=stored))
        )
        == set()
    )


def test_day_filter_is_pushed_down_to_all_export_scans(spark, awkward_export):
    plan = get_query_plan(
        warehouse.transaction_facts_of_day(spark, awkward_export, "2024-02-10")
    )
    assert len(re.findall(r"PushedFilters: .*EqualTo\(day,10\)", plan)) == 3


def test_as_of_join_prunes_later_partitions(stored):
    plan = get_query_plan(as_of_facts(stored, TRANSACTION_FACT, [Day(2024, 1, 5)]))
    assert len(re.findall(r"PartitionFilters: .*year#\d+ <= 2024", plan)) == 2


def test_fact_shuffles_exclude_day_arrays(stored):
    for df in (find_dropped_facts(stored), as_of_facts(stored, TRANSACTION_FACT)):
        shuffles = re.findall(
            r"Input .*: (.*)\nArguments: hashpartitioning", get_query_plan(df)
        )
        fact_shuffles = [
            cols for cols in shuffles if "customer_id" in cols and "model_id" in cols
        ]
        assert len(fact_shuffles) == 2 and not re.findall(
            r"\b(days|customer)#", "".join(fact_shuffles)
        )


def test_large_table_is_rebalanced_by_day_for_parallel_writes(stored):
    table = stored.table(TRANSACTIONS)
    assert "REBALANCE_PARTITIONS_BY_COL" in get_query_plan(
        table.grouped_by_day(table.read())
    )


@pytest.mark.parametrize(
    "query",
    [
        warehouse.transaction_warehouse,
        warehouse.review_warehouse_as_of,
        warehouse.warehouse_reconciliation,
        quality.double_entered_transactions,
        quality.lake_day_inventory,
        quality.source_column_profile,
        reports.customer_running_spend,
        reports.customer_summary,
        reports.monthly_top_models,
        reports.revenue_cube,
        reports.service_cost_by_month,
        reports.top_words_by_model,
        reports.verified_reviews,
    ],
    ids=by_name,
)
def test_large_tables_avoid_broadcast_cross_join_single_partition_and_udfs(
    spark, awkward_export, query
):
    plan = get_query_plan(query(spark, awkward_export))
    assert not re.findall(r"Broadcast|Cartesian|SinglePartition|EvalPython", plan)


def test_global_ranking_shuffles_only_slice_aggregates_to_single_partition(
    spark, awkward_export
):
    plan = get_query_plan(reports.revenue_share_by_model(spark, awkward_export))
    assert not re.findall(r"Broadcast|Cartesian|EvalPython", plan)
    [shuffle_input] = re.findall(r"Input .*: (.*)\nArguments: SinglePartition", plan)
    assert all(
        re.match("_group|_slice|_carried", name)
        for name in re.findall(r"(\w+)#", shuffle_input)
    )


@pytest.mark.parametrize(
    ("query", "tables"),
    [
        (dashboards.rating_share, 3),
        (reports.monthly_top_models, 3),
        (reports.revenue_share_by_model, 3),
        (reports.service_cost_by_month, 2),
    ],
)
def test_reused_aggregates_are_computed_once(spark, awkward_export, query, tables):
    result_df = query(spark, awkward_export)
    result_df.collect()
    assert len(re.findall(r"\) ColumnarToRow", get_query_plan(result_df))) == tables
