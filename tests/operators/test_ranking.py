import pytest
from pyspark.sql.functions import col, desc

from forecourt.operators.ranking import (
    get_top_and_bottom_n,
    get_top_n,
    with_percent_of_total,
)
from tests.support.plans import get_query_plan
from tests.support.rows import create_df, values


@pytest.fixture
def totals(spark):
    return create_df(
        spark, "name string, total int", [("b", 3), ("a", 3), ("c", None), ("d", -2)]
    )


def test_top_and_bottom_n_rank_nulls_lowest_and_use_same_tiebreaker(totals):
    ranked_df = get_top_and_bottom_n(totals, "total", [col("name")], 3).orderBy(
        desc("side"), "place"
    )
    assert "".join(row.name for row in ranked_df.collect()) == "abd" + "cda"


def test_top_n_limits_each_partition_before_shuffle(totals):
    order_by = [desc("total")]
    assert "TakeOrderedAndProject" in get_query_plan(get_top_n(totals, order_by, 2))
    assert "2, Partial" in get_query_plan(get_top_n(totals, order_by, 2, per=["name"]))


def test_percent_of_total_handles_negative_and_null_values(totals):
    assert values(with_percent_of_total(totals, "total"), "pct") == [None, -50, 75, 75]


def test_percent_of_total_is_null_when_total_is_zero(spark):
    totals_df = create_df(spark, "total int", [(2,), (-2,)])
    assert values(with_percent_of_total(totals_df, "total"), "pct") == [None, None]
