"""The current customer dimension (SCD Type 1) and model name and price history (SCD Type 2)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from forecourt.functions.days import load_date
from forecourt.operators.versions import latest_version
from forecourt.sources.keyed_table import KeyedTable
from forecourt.sources.tables import CUSTOMERS

CUSTOMER_VALUES = CUSTOMERS.value_columns


def customer_dimension(spark: SparkSession, path: str) -> KeyedTable:
    """Return the dimension at ``path``. ``merge_action`` records each row's last merge outcome."""
    return KeyedTable(
        spark, path, f"{CUSTOMERS.schema.toDDL()}, merge_action string", ["id"]
    )


def seed_customers(dimension: KeyedTable, lake_customers_df: DataFrame) -> None:
    """Initialize the dimension with the latest lake record for each customer."""
    latest_df = lake_customers_df.groupBy("id").agg(
        latest_version(CUSTOMER_VALUES).alias("newest")
    )
    dimension.replace(
        latest_df.select("id", "newest.*", lit("inserted").alias("merge_action"))
    )


def merge_customers(dimension: KeyedTable, source_df: DataFrame) -> None:
    """Upsert a database snapshot into the dimension. Missing customers are soft-deleted."""
    values = struct(*CUSTOMER_VALUES)
    old, new = col("old"), col("new")
    action = (
        when(old.isNull(), "inserted")
        .when(new.isNull(), "deleted")
        .when(old == new, "unchanged")
        .otherwise("updated")
    )
    merged_df = (
        dimension.read()
        .select("id", values.alias("old"))
        .join(source_df.select("id", values.alias("new")), "id", "full")
        .select("id", coalesce(new, old).alias("kept"), action.alias("merge_action"))
    )
    dimension.replace(merged_df.select("id", "kept.*", "merge_action"))


def price_history(lake_models_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per version of a model's name and price.

    ``valid_to`` is exclusive, and null for the current version. Rows are first deduplicated by
    keeping the highest price, so the window functions see at most one row per model and date.
    """
    daily_states_df = (
        lake_models_df.select(
            col("id").alias("model_id"), load_date().alias("valid_from"), "*"
        )
        .filter(col("valid_from").isNotNull())
        .groupBy("model_id", "valid_from")
        .agg(F.max(struct("price", "model_name")).alias("state"))
    )
    model_window = Window.partitionBy("model_id").orderBy("valid_from")
    return (
        daily_states_df.withColumn("before", lag("state").over(model_window))
        .filter(~col("state").eqNullSafe(col("before")))
        .select(
            "model_id",
            row_number().over(model_window).alias("version_number"),
            "state.model_name",
            "state.price",
            "valid_from",
            lead("valid_from").over(model_window).alias("valid_to"),
        )
    )
