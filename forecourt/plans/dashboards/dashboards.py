"""Transaction and review dashboards for the latest warehouse day."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, avg, coalesce, col, count_if, desc

from forecourt.functions.days import Day, DayLike
from forecourt.functions.measures import with_unit_count, money_sum
from forecourt.operators.frames import union_with_labels
from forecourt.plans.dashboards import panels
from forecourt.sources.scratch import checkpointed
from forecourt.sources.tables import FACTS, REVIEW_FACT, TRANSACTION_FACT
from forecourt.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Dashboard:
    """One day's fact rows and the panels derived from them.

    Each panel has at most one dimension column from ``labels`` and some metrics from ``figures``.
    """

    facts: DataFrame
    panels: dict[str, DataFrame]
    labels: Sequence[str]
    figures: Sequence[str]

    def as_table(self) -> DataFrame:
        """Union all panels into one DataFrame, with nulls for metrics that a panel lacks."""
        label = coalesce(*(col(name).cast("string") for name in self.labels))
        return union_with_labels("panel", self.panels).select(
            "panel", label.alias("label"), *self.figures
        )

    def show(self, limit: int = panels.CLOUD_WORD_COUNT) -> None:
        """Print the first ``limit`` rows of each panel, by rank or by descending percentage."""
        sort_orders = {"place": asc("place"), "pct": desc("pct")}
        for name, df in self.panels.items():
            order_by = [
                sort_orders[column] for column in df.columns if column in sort_orders
            ]
            print(name)
            df.orderBy(*order_by, df.columns[0]).show(limit, truncate=False)


def sales_dashboard(warehouse: Warehouse) -> Dashboard:
    """Build sales totals, model rankings and shares. All six panels reuse one scan of the day."""
    facts = warehouse.table(TRANSACTION_FACT).read_newest_day()
    labels = ("model_name", "payment_method")
    sales_df = checkpointed(panels.aggregate_sales(with_unit_count(facts), *labels))
    panel_dfs = {
        "total": panels.sales_totals(sales_df),
        "top_revenue": panels.highest_revenue(sales_df),
        "bottom_revenue": panels.lowest_revenue(sales_df),
        "top_count": panels.most_sold(sales_df),
        "revenue_share": panels.revenue_shares(sales_df),
        "payment_share": panels.payment_shares(sales_df),
    }
    return Dashboard(
        facts, panel_dfs, labels, ("place", "revenue", "transaction_count", "pct")
    )


def ratings_dashboard(warehouse: Warehouse) -> Dashboard:
    """Build the rating distribution, the best and worst rated models, and the word cloud."""
    facts = warehouse.table(REVIEW_FACT).read_newest_day()
    ratings_df = checkpointed(panels.aggregate_ratings(with_unit_count(facts)))
    word_cloud_df = panels.word_cloud(panels.word_counts(with_unit_count(facts)))
    panel_dfs = {
        "rating_share": panels.rating_shares(ratings_df),
        "top_rated": panels.best_rated(ratings_df),
        "bottom_rated": panels.worst_rated(ratings_df),
        "top_words": word_cloud_df,
    }
    panel_dfs = {
        name: df.withColumnRenamed("review_count", "frequency")
        for name, df in panel_dfs.items()
    }
    labels = ("rating", "model_name", "word")
    return Dashboard(
        facts, panel_dfs, labels, ("place", "frequency", "avg_rating", "pct")
    )


DASHBOARDS: dict[str, Callable[[Warehouse], Dashboard]] = {
    "transactions": sales_dashboard,
    "reviews": ratings_dashboard,
}


def open_dashboard(warehouse: Warehouse, name: str) -> Dashboard:
    """Build the named dashboard, reading only its own fact table."""
    if name not in DASHBOARDS:
        raise ValueError(
            f"unknown dashboard {name!r}; the dashboards are {', '.join(DASHBOARDS)}"
        )
    return DASHBOARDS[name](warehouse)


def build_daily_report(warehouse: Warehouse, execution_date: DayLike) -> DataFrame:
    """Aggregate one warehouse day's sales and ratings by model name."""
    days = [Day.parse(execution_date)]
    facts = union_with_labels(
        "fact", {fact.kind: warehouse.counted_facts(fact, days) for fact in FACTS}
    )
    return facts.groupBy("model_name").agg(
        count_if(col("fact") == TRANSACTION_FACT.kind).alias("transaction_count"),
        money_sum("amount").alias("revenue"),
        count_if(col("fact") == REVIEW_FACT.kind).alias("review_count"),
        avg("rating").alias("avg_rating"),
    )
