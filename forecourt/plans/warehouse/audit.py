"""Audit rows dropped or duplicated by the same-day join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_min,
    col,
    collect_set,
    count,
    count_distinct,
    greatest,
    lit,
    when,
)

from forecourt.functions.days import DAY_COLUMNS, load_day
from forecourt.functions.measures import money_sum, null_to_zero
from forecourt.operators.frames import union_with_labels
from forecourt.operators.joins import Dimension, star_join
from forecourt.plans.warehouse.facts import (
    DIMENSION_REFS,
    DimensionRef,
    with_fact_multiplicity,
)
from forecourt.sources.day_table import DayPartitionedTable
from forecourt.sources.lake import LakeReader
from forecourt.sources.tables import FACTS, TRANSACTION_FACT
from forecourt.sources.warehouse import Warehouse

MATCHED = "same_day"


def find_dropped_facts(lake: LakeReader) -> DataFrame:
    """Return transactions and reviews dropped by the join, with customer and model key statuses.

    Each status indicates when the dimension key was loaded relative to the row's load day:
    ``same_day``, ``earlier``, ``later`` or ``unknown``. A null foreign key gives ``null_key``.
    """
    fact_columns = [
        "fact_id",
        *(dim_ref.key for dim_ref in DIMENSION_REFS),
        *DAY_COLUMNS,
    ]
    sources = {
        fact.kind: lake.read(fact.source)
        .withColumnRenamed("id", "fact_id")
        .select(*fact_columns)
        for fact in FACTS
    }
    joined = star_join(
        union_with_labels("fact", sources),
        *(_key_status_dimension(lake, dim_ref) for dim_ref in DIMENSION_REFS),
        how="left",
    )
    classified = joined.select("fact", *fact_columns, "customer_status", "model_status")
    return classified.filter(
        (col("customer_status") != MATCHED) | (col("model_status") != MATCHED)
    )


def _key_status_dimension(lake: LakeReader, dim_ref: DimensionRef) -> Dimension:
    """Build a dimension of distinct load days per key that adds a status to each joined row."""
    load_days_by_key = (
        dim_ref.loads(lake)
        .groupBy(dim_ref.key)
        .agg(collect_set(load_day()).alias("days"))
    )
    status = (
        when(col(dim_ref.key).isNull(), "null_key")
        .when(col("days").isNull(), "unknown")
        .when(array_contains("days", load_day()), MATCHED)
        .when(array_min("days") < load_day(), "earlier")
        .otherwise("later")
    )

    def add_status(df: DataFrame) -> DataFrame:
        return df.withColumn(f"{dim_ref.role}_status", status).drop("days")

    return Dimension(load_days_by_key, [dim_ref.key], then=add_status)


def quarantine_dropped_facts(lake: LakeReader, path: str) -> DayPartitionedTable:
    """Write :func:`find_dropped_facts` output by load day, overwriting previous results."""
    dropped = find_dropped_facts(lake)
    quarantine = DayPartitionedTable(dropped.sparkSession, path, dropped.schema)
    quarantine.replace_days(dropped)
    return quarantine


def reconcile(lake: LakeReader) -> DataFrame:
    """Reconcile row counts and amounts per load day: fact = lake - dropped + extra."""
    copies = col("copies")
    weights = {
        "lake": lit(1),
        "dropped": (copies == 0).cast("int"),
        "extra": greatest(copies - 1, lit(0)),
        "fact": copies,
    }
    agg_exprs = []
    for name, weight in weights.items():
        agg_exprs.append(F.sum(col("rows") * weight).alias(f"{name}_rows"))
        agg_exprs.append(
            null_to_zero(money_sum(col("amount") * weight)).alias(f"{name}_amount")
        )
    return (
        with_fact_multiplicity(lake, TRANSACTION_FACT, how="left")
        .groupBy(*DAY_COLUMNS, "copies")
        .agg(count("*").alias("rows"), money_sum("amount").alias("amount"))
        .groupBy(*DAY_COLUMNS)
        .agg(*agg_exprs)
    )


def stored_fact_counts(warehouse: Warehouse) -> DataFrame:
    """Count rows and distinct IDs per fact table and day."""
    facts_by_kind = {
        fact.kind: warehouse.counted_facts(fact).withColumnRenamed(
            fact.id_column, "fact_id"
        )
        for fact in FACTS
    }
    return (
        union_with_labels("fact", facts_by_kind)
        .groupBy("fact", *DAY_COLUMNS)
        .agg(
            count("*").alias("fact_rows"),
            count_distinct("fact_id").alias("distinct_ids"),
        )
    )
