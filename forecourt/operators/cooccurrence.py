"""Item co-occurrence counts: the number of owners shared by each pair of catalogue items."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, floor, lit, sequence, size

# Baskets are split into tiles of this many items to bound the work per row.
TILE_SIZE = 64


def count_cooccurrences(baskets: DataFrame) -> DataFrame:
    """Count the ``owners`` of each pair of items that share a basket, with ``item_a < item_b``.

    ``baskets`` has one row per owner with ``items``, a sorted array without duplicates.

    The upper triangle of the co-occurrence matrix is computed tile by tile, without a self-join.
    Tasks add each tile directly to their partial aggregates, so only tiles and matrix cells are
    shuffled, and the tiles of a very large basket are distributed across tasks.
    """
    last_tile = floor((size("items") - 1) / TILE_SIZE).cast("int")

    def get_tile(index_column: str) -> Column:
        return F.slice("items", col(index_column) * TILE_SIZE + 1, TILE_SIZE)

    tiles = (
        baskets.filter(size("items") > 1)
        .withColumn("row", explode(sequence(lit(0), last_tile)))
        .withColumn("column", explode(sequence("row", last_tile)))
        .groupBy(get_tile("row").alias("rows"), get_tile("column").alias("columns"))
        .agg(count("*").alias("owners"))
    )
    return (
        tiles.select(explode("rows").alias("item_a"), "columns", "owners")
        .select("item_a", explode("columns").alias("item_b"), "owners")
        .filter(col("item_a") < col("item_b"))
        .groupBy("item_a", "item_b")
        .agg(F.sum("owners").alias("owners"))
    )
