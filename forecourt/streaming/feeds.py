"""Streaming versions of the ingest and ETL jobs. The caller sets a trigger and starts them."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    collect_set,
    explode,
    expr,
)
from pyspark.sql.streaming import DataStreamWriter

from forecourt.functions.days import Day, DayLike, collect_load_days
from forecourt.operators.joins import star_join
from forecourt.operators.ranking import get_top_n
from forecourt.plans.warehouse.facts import DIMENSION_REFS
from forecourt.sources.archive import rows_ever_loaded
from forecourt.sources.day_table import DayPartitionedTable
from forecourt.sources.lake import LakeReader
from forecourt.sources.scratch import cached
from forecourt.sources.tables import Fact
from forecourt.sources.warehouse import Warehouse
from forecourt.streaming.sinks import append_sink

# A batch's id span is split into ID_SLOTS equal-width buckets, and the non-empty ones are
# broadcast. The buckets are also grouped into ID_RANGE_COUNT ranges that filter the scan.
ID_SLOTS = 2**20
ID_RANGE_COUNT = 32


def stream_to_lake(
    stream_df: DataFrame,
    target: DayPartitionedTable,
    execution_date: DayLike | None = None,
) -> DataStreamWriter:
    """Append incoming rows whose id is not yet in the lake, even if ids arrive out of order.

    Rows are deduplicated against the lake itself, so the stream is stateless. Each batch is read
    once and compared only with the lake ids returned by :func:`find_ids_near_batch`.

    Without ``execution_date``, each batch goes to the partition for the day it is written.
    """
    fixed_day = None if execution_date is None else Day.parse(execution_date)

    def append_batch(df: DataFrame, batch_name: str) -> None:
        target.recover()
        day = fixed_day or Day.parse(datetime.date.today())
        with cached(df):
            existing_ids = find_ids_near_batch(rows_ever_loaded(target), df)
            if existing_ids is not None:
                deduped_df = get_top_n(
                    df, list(map(asc_nulls_last, df.columns)), 1, per=["id"]
                )
                target.append_to_day(
                    deduped_df.join(existing_ids.distinct(), "id", "left_anti"),
                    day,
                    batch_name,
                )

    return append_sink(stream_df.dropna(subset="id"), target, append_batch)


def find_ids_near_batch(
    existing_df: DataFrame, batch_df: DataFrame
) -> DataFrame | None:
    """Return the ids in ``existing_df`` close to an id in ``batch_df``, or None for an empty batch.

    A very old id in the batch adds only its own range to the scan, not all the history since.
    Parquet statistics prune the other files, and ``existing_df`` is not shuffled.
    """
    min_id, max_id = batch_df.agg(F.min("id"), F.max("id")).first()
    if min_id is None:
        return None
    bucket_width = 1 + (max_id - min_id) // ID_SLOTS
    bucket = expr(f"id DIV {bucket_width}")
    by_range = batch_df.groupBy(
        expr(f"id DIV {bucket_width * (ID_SLOTS // ID_RANGE_COUNT)}")
    )
    range_stats = by_range.agg(
        F.min("id").alias("low"),
        F.max("id").alias("high"),
        collect_set(bucket).alias("slots"),
    ).toArrow()
    bounds = zip(range_stats["low"].to_pylist(), range_stats["high"].to_pylist())
    in_range_df = existing_df.filter(
        " OR ".join(f"id >= {low} AND id <= {high}" for low, high in bounds)
    )
    buckets_df = existing_df.sparkSession.createDataFrame(range_stats).select(
        explode("slots").alias("slot")
    )
    return in_range_df.select("id").join(
        broadcast(buckets_df), bucket == col("slot"), "left_semi"
    )


def stream_to_warehouse(
    stream_df: DataFrame, lake: LakeReader, warehouse: Warehouse, fact: Fact
) -> DataStreamWriter:
    """Build facts by joining incoming lake rows to same-day customers and models from ``lake``.

    Each batch rereads the dimensions, and only for the load days that it covers. A day's
    customers and models must therefore reach the lake before its transactions and reviews do.
    """
    target = warehouse.table(fact)

    def append_batch(df: DataFrame, batch_name: str) -> None:
        days = collect_load_days(df)
        if not days:
            return
        dimensions = (
            ref.same_day_rows(ref.loads(lake, days)) for ref in DIMENSION_REFS
        )
        target.append(fact.shaped(star_join(df, *dimensions)), batch_name)

    return append_sink(stream_df, target, append_batch)
