"""Build warehouse facts by star-joining lake transactions and reviews to their dimensions."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from forecourt.functions.days import DAY_COLUMNS, Days, is_after, load_day
from forecourt.functions.measures import null_to_zero
from forecourt.operators.day_tasks import DAY_TASK
from forecourt.operators.joins import (
    Dimension,
    JoinType,
    with_day_partitioning,
    star_join,
)
from forecourt.operators.sizes import is_broadcastable, coalesce_if_small
from forecourt.operators.versions import (
    history_start_day,
    value_as_of,
    build_value_history,
)
from forecourt.sources.lake import LakeReader
from forecourt.sources.scratch import checkpointed, written
from forecourt.sources.tables import CAR_MODELS, CUSTOMERS, Fact, Table


class DimensionRef(NamedTuple):
    """A reference to a dimension that is joined on ``<role>_id`` and provides ``<role>_name``."""

    role: str
    table: Table

    @property
    def key(self) -> str:
        return f"{self.role}_id"

    @property
    def name(self) -> str:
        return f"{self.role}_name"

    def loads(self, lake: LakeReader, days: Days = None) -> DataFrame:
        """Read the dimension's join key, name and load day from the lake."""
        df = lake.read(self.table, days)
        return df.selectExpr(f"id AS {self.key}", self.name, *DAY_COLUMNS)

    def same_day_rows(self, dim_df: DataFrame) -> Dimension:
        """Return ``dim_df`` as a dimension joined on key and load day, keeping duplicates."""
        return Dimension(dim_df, [self.key, *DAY_COLUMNS], repeats=True)

    def daily_id_ranges(self, dim_df: DataFrame) -> Dimension:
        """Return a dimension that filters facts by the daily min and max key of ``dim_df``.

        Ingestion copies only ids above the watermark, so this removes most of the rows that a
        same-day join would drop before they are shuffled.
        """
        bounds = F.min(self.key).alias("least"), F.max(self.key).alias("greatest")
        is_in_range = col(self.key).between(col("least"), col("greatest"))

        def filter_in_range(df: DataFrame) -> DataFrame:
            return df.filter(is_in_range).drop("least", "greatest")

        return Dimension(
            written(dim_df.groupBy(*DAY_COLUMNS).agg(*bounds)),
            DAY_COLUMNS,
            then=filter_in_range,
        )

    def same_day_counts(self, dim_df: DataFrame, *columns: str) -> Dimension:
        """Like :meth:`same_day_rows`, but aggregate to a row count per key, day and ``columns``."""
        join_keys = [self.key, *DAY_COLUMNS]
        grouped = coalesce_if_small(dim_df).groupBy(*join_keys, *columns)
        return Dimension(grouped.agg(count("*").alias(self.role)), join_keys)

    def name_histories(self, dim_df: DataFrame) -> Dimension:
        """Return a dimension with each key's name history in a column named after the role."""
        history_df = build_value_history(dim_df, self.key, self.name)
        return Dimension(history_df.withColumnRenamed("history", self.role), [self.key])

    def names_as_of(self, dim_df: DataFrame) -> Dimension:
        """Return a dimension with names as of each fact's load day; drop early-arriving facts."""

        def resolve_name(df: DataFrame) -> DataFrame:
            matched_df = df.filter(history_start_day(col(self.role)) <= load_day())
            return matched_df.withColumn(self.name, value_as_of(self.role)).drop(
                self.role
            )

        return self.name_histories(dim_df)._replace(then=resolve_name)


CUSTOMER_REF = DimensionRef("customer", CUSTOMERS)
MODEL_REF = DimensionRef("model", CAR_MODELS)
DIMENSION_REFS = (CUSTOMER_REF, MODEL_REF)


def _join_dimensions(
    fact: Fact, source_df: DataFrame, dimensions: Sequence[Dimension], by_day: bool
) -> DataFrame:
    """Join ``dimensions`` and select the fact columns, plus ``DAY_TASK`` if partitioned by day."""
    joined_df = star_join(
        source_df,
        *(with_day_partitioning(source_df, dimensions) if by_day else dimensions),
    )
    return (
        fact.shaped(joined_df, DAY_TASK)
        if DAY_TASK in joined_df.columns
        else fact.shaped(joined_df)
    )


def same_day_facts(
    lake: LakeReader, fact: Fact, days: Days = None, by_day: bool = False
) -> DataFrame:
    """Build facts for ``days`` (default: all) from customers and models with the same load day.

    Rows missing either match are dropped. Duplicate customers or models within a day cause fan-out.
    """
    dim_dfs = {ref: ref.loads(lake, days) for ref in DIMENSION_REFS}
    dimensions = [ref.same_day_rows(dim_dfs[ref]) for ref in DIMENSION_REFS]
    if by_day:
        shuffled_refs = (
            ref for ref in DIMENSION_REFS if not is_broadcastable(dim_dfs[ref])
        )
        range_filters = (ref.daily_id_ranges(dim_dfs[ref]) for ref in shuffled_refs)
        dimensions = [
            dim for dim in range_filters if is_broadcastable(dim.rows)
        ] + dimensions
    return _join_dimensions(fact, lake.read(fact.source, days), dimensions, by_day)


def latest_facts(
    lake: LakeReader,
    fact: Fact,
    select_rows: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Return the same-day facts of the latest day that has any, usually the last load day.

    Days are scanned newest first, so earlier days are never joined. Each result is checkpointed
    to avoid recomputing its join. ``select_rows`` is applied before checkpointing and must return
    at least one row for non-empty input.
    """
    for day in reversed(lake.days(fact.source)):
        facts_df = checkpointed(select_rows(same_day_facts(lake, fact, [day])))
        if not facts_df.isEmpty():
            return facts_df
    return select_rows(same_day_facts(lake, fact, []))


def as_of_facts(
    lake: LakeReader, fact: Fact, days: Days = None, by_day: bool = False
) -> DataFrame:
    """Build facts for ``days`` (default: all) with dimension names as of each row's load day.

    A lake partition holds only new customers and models, so this keeps the returning customers
    that :func:`same_day_facts` drops. The join never fans out.
    """
    cutoff_filter = ~is_after(max(days)) if days else lit(True)
    dimensions = [
        ref.names_as_of(ref.loads(lake).filter(cutoff_filter)) for ref in DIMENSION_REFS
    ]
    return _join_dimensions(fact, lake.read(fact.source, days), dimensions, by_day)


def with_fact_multiplicity(
    lake: LakeReader, fact: Fact, *model_columns: str, how: JoinType = "inner"
) -> DataFrame:
    """Return lake rows with ``copies``, the number of same-day facts that each produces.

    Duplicate customers and models are pre-aggregated to avoid join fan-out. A row is split only
    when its matching model rows differ in ``model_columns``. With ``how="left"``, unmatched rows
    are kept with ``copies`` set to 0.
    """
    joined_df = star_join(
        lake.read(fact.source),
        CUSTOMER_REF.same_day_counts(CUSTOMER_REF.loads(lake)),
        MODEL_REF.same_day_counts(MODEL_REF.loads(lake), *model_columns),
        how=how,
    )
    multiplicity = null_to_zero(col(CUSTOMER_REF.role) * col(MODEL_REF.role))
    return joined_df.withColumn("copies", multiplicity).drop(
        CUSTOMER_REF.role, MODEL_REF.role
    )


def counted_facts(lake: LakeReader, fact: Fact) -> DataFrame:
    """Build all same-day facts directly from the lake, in the format that the reports expect."""
    return with_fact_multiplicity(lake, fact, MODEL_REF.name).withColumnRenamed(
        "id", fact.id_column
    )
