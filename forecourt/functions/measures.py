"""Measures over warehouse facts.

Reports read *counted facts*: each row represents ``copies`` identical facts. A customer or model
loaded several times on one day causes join fan-out. Storing that multiplicity as a weight keeps a
report's cost proportional to the size of the lake, regardless of the number of duplicates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, when
from pyspark.sql.types import DecimalType

MONEY_TOTAL_TYPE = DecimalType(20, 2)


def with_unit_count(df: DataFrame) -> DataFrame:
    """Convert rows to counted facts by setting ``copies`` to 1."""
    return df.withColumn("copies", lit(1).cast("long"))


def money_sum(amount: Column | str) -> Column:
    """Return the exact sum of the non-null amounts, or null if there are none."""
    return F.sum(amount).cast(MONEY_TOTAL_TYPE)


def null_to_zero(column: Column | str) -> Column:
    """Replace nulls in ``column`` with 0."""
    return coalesce(column, lit(0))


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as an unrounded percentage of ``total``, or null if ``total`` is zero."""
    return try_divide(part.cast("double") * 100, total.cast("double"))


def fact_count() -> Column:
    """Count facts by summing ``copies``."""
    return F.sum("copies")


def revenue() -> Column:
    """Sum the transaction amounts, weighted by ``copies``."""
    return money_sum(col("amount") * col("copies"))


def mean_rating() -> Column:
    """Average the non-null review ratings, weighted by ``copies``."""
    rating, copies = col("rating"), col("copies")
    return F.sum(rating * copies) / F.sum(when(rating.isNotNull(), copies))
