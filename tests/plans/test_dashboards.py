import pytest

from forecourt.plans.dashboards.dashboards import open_dashboard
from forecourt.plans.dashboards.previews import latest_days, preview_latest_day
from forecourt.plans.inputs import Inputs, MissingInput
from forecourt.plans.reports import queries as reports
from forecourt.plans.warehouse.etl import backfill
from forecourt.sources.lake import LakeExport
from forecourt.sources.tables import REVIEW_FACT, TRANSACTIONS
from forecourt.sources.warehouse import Warehouse
from tests.support.rows import to_multiset, values


@pytest.fixture(scope="module")
def built(spark, showroom_export, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("warehouse")))
    backfill(LakeExport(spark, showroom_export), warehouse)
    return warehouse


def test_each_dashboard_uses_its_own_latest_day(built):
    assert values(open_dashboard(built, "transactions").facts, "transaction_year") == [
        2024,
        2024,
    ]
    assert values(open_dashboard(built, "reviews").facts, "review_year") == [2023]


def test_panels_are_accessible_by_name(built):
    assert to_multiset(
        open_dashboard(built, "transactions").panels["total"]
    ) == to_multiset([(200, 2)])
    top_words_df = open_dashboard(built, "reviews").panels["top_words"]
    assert to_multiset(top_words_df) == to_multiset([(1, "good", 1), (2, "too", 1)])


def test_show_prints_every_panel(built, capsys):
    dashboard = open_dashboard(built, "transactions")
    dashboard.show()
    assert set(dashboard.panels) <= set(capsys.readouterr().out.splitlines())


def test_rejects_unknown_dashboard(built):
    with pytest.raises(ValueError, match="transactions, reviews"):
        open_dashboard(built, "suppliers")


def test_preview_supports_warehouse_tables(built):
    preview_df = preview_latest_day(built.table(REVIEW_FACT))
    assert to_multiset(
        preview_df.select("place", "review_id", "day_rows")
    ) == to_multiset([(1, 2, 1)])


def test_per_column_maxima_miss_latest_day_across_year_boundary(spark, showroom_export):
    result_df = latest_days(LakeExport(spark, showroom_export).read(TRANSACTIONS))
    assert to_multiset(result_df) == to_multiset(
        [("newest", 2024, 1, 2, 1), ("separate_maxima", 2024, 12, 29, 0)]
    )


@pytest.mark.parametrize(
    "report", [reports.daily_kpi_history, reports.review_word_frequencies]
)
def test_report_returns_same_result_from_warehouse_and_lake(
    spark, showroom_export, built, report
):
    assert to_multiset(report(spark, Inputs(warehouse=built))) == to_multiset(
        report(spark, showroom_export)
    )


def test_report_error_names_missing_input(spark, built):
    with pytest.raises(MissingInput, match="database"):
        reports.revenue_cube(spark, Inputs(warehouse=built))
