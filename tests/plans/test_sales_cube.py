"""Tests for the sales cube, using synthetic transactions from many customers."""

from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, grouping_id

from forecourt.plans.reports import catalogue
from tests.support.plans import create_skewed_df
from tests.support.rows import create_df, to_multiset

pytestmark = pytest.mark.usefixtures("either_plans")


@pytest.fixture
def models(spark):
    return create_df(
        spark, "id bigint, model_name string", [(0, "Orla"), (1, "Pim"), (2, "Orla")]
    )


@pytest.fixture
def sales(spark):
    return create_skewed_df(spark).selectExpr(
        "id",
        "key AS customer_id",
        "pmod(xxhash64(id, 1), 4) AS model_id",
        "CAST(nullif(id % 7, 0) - 3 AS decimal(10,2)) AS amount",
        "get(array('Cash', 'cash'), pmod(hash(id, 2), 3)) AS payment_method",
        "get(array('purchase', ''), pmod(hash(id, 3), 3)) AS transaction_type",
    )


def test_customers_are_preaggregated_before_subtotal_expansion(
    sales, models, monkeypatch
):
    expand_spy = Mock(wraps=catalogue.in_every_subtotal)
    monkeypatch.setattr(catalogue, "in_every_subtotal", expand_spy)
    catalogue.sales_cube(sales, models)
    # Three values per dimension, once for the non-skewed customers and once for the hot key.
    assert expand_spy.call_args.args[0].count() <= 2 * 3**3


def test_matches_builtin_cube_for_regular_hot_and_null_customer_keys(sales, models):
    dimensions = ["model_name", "payment_method", "transaction_type"]
    expected_df = (
        sales.join(models.toDF("model_id", "model_name"), "model_id", "left")
        .cube(*dimensions)
        .agg(grouping_id(), count("*"), F.sum("amount"), count_distinct("customer_id"))
    )
    agg_columns = ["rolled_up", "transaction_count", "revenue", "customer_count"]
    assert to_multiset(
        catalogue.sales_cube(sales, models).select(*dimensions, *agg_columns)
    ) == to_multiset(expected_df)
