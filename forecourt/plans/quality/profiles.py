"""Data profiling: per-column and per-load table statistics."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    explode,
    length,
    lit,
    map_from_entries,
    posexplode,
    row_number,
    struct,
    try_element_at,
    when,
)

from forecourt.functions.days import DAY_COLUMNS
from forecourt.functions.measures import null_to_zero
from forecourt.operators.frames import union_with_labels


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table and column with its exact null and distinct counts.

    String columns also report their empty-string count and maximum length. Each table is scanned
    once, and all tables share one shuffle, with value counts partially aggregated on the map side.
    """
    value = col("value")
    frequency = col("rows")
    is_text = col("is_text")
    metadata = union_with_labels(
        "table_name", {name: _column_metadata(df) for name, df in tables.items()}
    )
    unpivoted = {name: _unpivot_values(df) for name, df in tables.items()}
    column_stats = (
        union_with_labels("table_name", unpivoted)
        .groupBy("table_name", "position", value)
        .agg(count("*").alias("rows"))
        .groupBy("table_name", "position")
        .agg(
            F.sum(frequency).alias("row_count"),
            F.sum(when(value.isNull(), frequency)).alias("null_count"),
            count(value).alias("distinct_count"),
            F.sum(when(value == "", frequency)).alias("empty_count"),
            F.max(length(value)).alias("max_length"),
        )
    )
    return metadata.join(column_stats, ["table_name", "position"], "left").select(
        "table_name",
        "column_name",
        null_to_zero("row_count").alias("row_count"),
        null_to_zero("null_count").alias("null_count"),
        null_to_zero("distinct_count").alias("distinct_count"),
        when(is_text, null_to_zero("empty_count")).alias("empty_count"),
        when(is_text, col("max_length")).alias("max_length"),
    )


def _unpivot_values(df: DataFrame) -> DataFrame:
    string_values = array(*(col(name).cast("string") for name in df.columns))
    return df.select(posexplode(string_values).alias("position", "value"))


def _column_metadata(df: DataFrame) -> DataFrame:
    """Return one row per schema column, so empty tables still appear in the profile."""
    string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
    metadata = df.sparkSession.tvf.posexplode(lit(df.columns)).toDF(
        "position", "column_name"
    )
    return metadata.withColumn("is_text", col("column_name").isin(string_cols))


def load_inventory(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return load statistics for each lake table, for every day present in any of the tables.

    Zero rows indicate a missing load, more rows than distinct ids a duplicate run, and more
    distinct ids than new ids a reload. ``watermark`` is the table's maximum id as of that day.
    """
    ids_by_table = {name: df.select("id", *DAY_COLUMNS) for name, df in tables.items()}
    # This window runs after aggregation, so each id has one row per load day despite duplicates.
    load_number = row_number().over(
        Window.partitionBy("table_name", "id").orderBy(*DAY_COLUMNS)
    )
    stats_struct = struct(
        F.sum("count").alias("row_count"),
        count("*").alias("distinct_ids"),
        count_if(col("load_number") == 1).alias("new_ids"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
    )
    load_stats = (
        union_with_labels("table_name", ids_by_table)
        .groupBy("table_name", "id", *DAY_COLUMNS)
        .count()
        .withColumn("load_number", load_number)
        .groupBy("table_name", *DAY_COLUMNS)
        .agg(stats_struct.alias("load"))
    )
    table_day_grid = (
        load_stats.groupBy(*DAY_COLUMNS)
        .agg(
            map_from_entries(collect_list(struct("table_name", "load"))).alias("loads")
        )
        .withColumn("table_name", explode(lit(list(tables))))
        .select(
            "table_name",
            *DAY_COLUMNS,
            try_element_at("loads", "table_name").alias("load"),
        )
        .select("table_name", *DAY_COLUMNS, "load.*")
    )
    cumulative_window = Window.partitionBy("table_name").orderBy(*DAY_COLUMNS)
    zero_filled_counts = {
        name: null_to_zero(name) for name in ("row_count", "distinct_ids", "new_ids")
    }
    return table_day_grid.withColumns(
        {**zero_filled_counts, "watermark": F.max("max_id").over(cumulative_window)}
    )
