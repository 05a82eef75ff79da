"""Change data capture: detect source-to-lake differences that watermark-based ingestion misses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from forecourt.operators.joins import lookup_join
from forecourt.operators.versions import latest_version
from forecourt.plans.ingest.incremental import FIRST_WATERMARK


def capture_changes(source_df: DataFrame, lake_df: DataFrame) -> DataFrame:
    """Return one row per changed id, with its source values and a ``change_type``.

    A source-only id is ``new`` if it is above the lake's watermark and ``late`` otherwise. A
    lake-only id is ``deleted``. An id is ``updated`` if its source row matches none of the lake
    rows from that id's latest load day.
    """
    value_struct = struct(*(name for name in source_df.columns if name != "id"))
    # Filtering null ids gives both joins the same input, so they can reuse one shuffle exchange.
    source_values = source_df.filter(col("id").isNotNull()).select(
        "id", value_struct.alias("current")
    )
    lake_match_status = (
        lookup_join(lake_df, source_values, ["id"], "left")
        .withColumn("agrees", value_struct.eqNullSafe(col("current")))
        .groupBy("id")
        .agg(latest_version(["agrees"])["agrees"].alias("agrees"))
    )
    watermark = lake_df.agg(coalesce(F.max("id"), lit(FIRST_WATERMARK))).scalar()
    change_type = (
        when(col("current").isNull(), "deleted")
        .when(
            col("agrees").isNull(), when(col("id") > watermark, "new").otherwise("late")
        )
        .when(~col("agrees"), "updated")
    )
    return (
        source_values.join(lake_match_status, "id", "full")
        .select("id", "current.*", change_type.alias("change_type"))
        .filter(col("change_type").isNotNull())
    )
