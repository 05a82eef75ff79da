"""Tests for the JDBC source, using a process-local in-memory Derby database."""

import uuid
from dataclasses import replace
from decimal import Decimal

import pytest
from forecourt.sources.database import JdbcDatabase
from forecourt.sources.tables import CAR_MODELS, CUSTOMERS, REVIEWS, SchemaMismatchError
from tests.support.plans import largest_partition_fraction, get_query_plan
from tests.support.rows import create_df, to_multiset, values

DERBY_DRIVER = "org.apache.derby.jdbc.EmbeddedDriver"

MODEL_ROWS = [
    (1, "Orla A ", "", Decimal("10000.01"), None),
    (2, None, "é\u0301 🚗\n" * 9000, Decimal("-0.05"), " "),
    *((model_id, "Pim C", "plain", None, "sedan") for model_id in range(3, 60)),
    (2**40, "Pim D", "after a wide gap", Decimal("99999999.99"), ""),
]


@pytest.fixture(scope="module")
def database(spark):
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    url = f"jdbc:derby:memory:test_{uuid.uuid4().hex}"
    tables = {
        "CarModels": create_df(spark, CAR_MODELS.schema, MODEL_ROWS),
        "Reviews": create_df(
            spark, "id int, customer_id int, model_id int, rating double", []
        ),
        "Customers": create_df(
            spark, CUSTOMERS.schema.toDDL().replace("BIGINT", "INT"), [(1, "Ada ")]
        ),
    }
    for name, df in tables.items():
        writer = df.toDF(*map(str.upper, df.columns)).write
        if name == "Customers":
            writer = writer.option(
                "createTableColumnTypes", "CUSTOMER_NAME VARCHAR(20)"
            )
        writer.jdbc(f"{url};create=true", name, properties={"driver": DERBY_DRIVER})
    return JdbcDatabase(spark, url, DERBY_DRIVER)


@pytest.mark.parametrize(("fetch_size", "connections"), [(1, 1), (100, 8), (7, 100)])
def test_read_preserves_values_across_fetch_sizes_and_connection_counts(
    database, fetch_size, connections
):
    configured_database = replace(
        database, fetch_size=fetch_size, connections=connections
    )
    assert to_multiset(configured_database.read(CAR_MODELS)) == to_multiset(MODEL_ROWS)


def test_watermark_filter_is_pushed_down_to_database(database):
    df = database.read_above(CAR_MODELS, 58)
    assert values(df, "id") == [59, 2**40]
    assert "Scan JDBCRelation" in get_query_plan(df) and "Filter" not in get_query_plan(
        df
    )
    assert database.read_above(CAR_MODELS, 2**40) is None


def test_large_id_gap_does_not_skew_jdbc_partitions(database):
    assert (
        largest_partition_fraction(replace(database, connections=4).read(CAR_MODELS))
        < 1 / 3
    )


def test_schema_check_reports_both_missing_column_and_type_mismatch(database):
    with pytest.raises(
        SchemaMismatchError, match="reviews: rating is double, not int; comment is miss"
    ):
        database.check(REVIEWS)


def test_repr_does_not_expose_credentials(spark):
    # This is a dummy password.
    database = JdbcDatabase(
        spark, "jdbc:x://host?password=sesame", DERBY_DRIVER, password="sesame"
    )
    assert "sesame" not in repr(database)
