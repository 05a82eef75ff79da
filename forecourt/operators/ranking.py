"""Top-N and bottom-N rankings, and percent-of-total calculations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, row_number, when

from forecourt.functions.measures import percent
from forecourt.operators.sizes import has_small_inputs


def get_top_n(
    df: DataFrame, order_by: Sequence[Column], n: int, per: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``n`` rows by ``order_by``, overall or ``per`` group, ranked in ``place``.

    Each task limits its rows to ``n`` per group before the shuffle, so large groups do not
    cause skew.
    """
    if not per:
        df = df.orderBy(*order_by).limit(n)
    rank = row_number().over(Window.partitionBy(*per).orderBy(*order_by))
    return df.withColumn("place", rank).filter(col("place") <= n)


def get_top_and_bottom_n(
    df: DataFrame,
    measure: str,
    tiebreakers: Sequence[Column],
    n: int,
    per: Sequence[str] = (),
) -> DataFrame:
    """Return the ``n`` highest and lowest rows by ``measure``, with ``side`` 'top' or 'bottom'.

    Nulls rank lowest. ``tiebreakers`` are applied in the same direction on both sides.
    """
    expanded = df.withColumn("side", explode(lit(["top", "bottom"])))
    is_top = col("side") == "top"
    order_by = [
        when(is_top, col(measure)).desc_nulls_last(),
        when(~is_top, col(measure)).asc_nulls_first(),
        *tiebreakers,
    ]
    return get_top_n(expanded, order_by, n, per=[*per, "side"])


def with_percent_of_total(
    df: DataFrame, measure: str, per: Sequence[str] = ()
) -> DataFrame:
    """Add ``pct``, each aggregated row's percentage of ``measure``, overall or ``per`` group."""
    if per:
        total = F.sum(measure).over(Window.partitionBy(*per))
    elif has_small_inputs(df):
        df = df.coalesce(1)
        total = F.sum(measure).over(Window.partitionBy())
    else:
        total = df.agg(F.sum(measure)).scalar()
    return df.withColumn("pct", percent(col(measure), total))
