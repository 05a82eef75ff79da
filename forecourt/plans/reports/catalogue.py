"""Car model reports: revenue, service costs and co-purchase analysis."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    get,
    lit,
    sort_array,
    trunc,
    unix_date,
    when,
)

from forecourt.functions.days import DAY_COLUMNS, DAYS_PER_WEEK, load_date
from forecourt.functions.measures import MONEY_TOTAL_TYPE, money_sum, null_to_zero
from forecourt.operators.cooccurrence import count_cooccurrences
from forecourt.operators.frames import (
    flag_first_in_subtotals,
    in_every_subtotal,
    union_by_name,
)
from forecourt.operators.joins import JoinType, lookup_join
from forecourt.operators.sequences import Sequences, running_sum, sequence_sum
from forecourt.operators.skew import HotKeys, estimate_partition_count
from forecourt.operators.versions import keep_earliest_loads
from forecourt.sources.scratch import written
from forecourt.sources.tables import PURCHASE


def with_model_name(
    rows: DataFrame, models: DataFrame, how: JoinType = "inner"
) -> DataFrame:
    """Add ``model_name`` to ``rows`` by joining ``models`` on ``model_id``."""
    model_names = models.select(col("id").alias("model_id"), "model_name")
    return lookup_join(rows, model_names, ["model_id"], how)


def purchases_with_model_name(transactions: DataFrame, models: DataFrame) -> DataFrame:
    """Return ``id``, ``customer_id`` and ``model_name`` for purchases that have all three."""
    purchases = transactions.filter(col("transaction_type") == PURCHASE)
    enriched = with_model_name(
        purchases.filter(col("customer_id").isNotNull()),
        models.filter(col("model_name").isNotNull()),
    )
    return enriched.select("id", "customer_id", "model_name")


def sales_cube(transactions: DataFrame, models: DataFrame) -> DataFrame:
    """Build a sales cube over model name, payment method and transaction type.

    The measures are transaction count, revenue and distinct customers. ``rolled_up`` is a grouping
    ID bitmask that distinguishes rolled-up columns from real nulls: 4 for model name, 2 for payment
    method and 1 for transaction type. The grand total is returned even for empty input.
    """
    dimensions = ["model_name", "payment_method", "transaction_type"]
    num_partitions = estimate_partition_count(transactions)
    hot_keys = HotKeys.find(transactions, ["customer_id"], num_partitions)
    partition_keys = ["customer_id", *hot_keys.salt_columns]
    enriched = with_model_name(
        hot_keys.spread(transactions), models, "left"
    ).repartition(num_partitions, *partition_keys)

    # Flag each customer's first row in each subtotal to make distinct counts additive, so only the
    # finest-grain aggregates are expanded into the eight grouping sets. The few hot customer keys
    # span several partitions, so keep their IDs and count them in the final aggregation instead.
    is_non_hot_customer = col("customer_id").isNotNull() & ~hot_keys.is_hot
    first_row_flags = enumerate(flag_first_in_subtotals(partition_keys, dimensions))
    flag_columns = {
        f"first_{rolled_up}": is_non_hot_customer & is_first
        for rolled_up, is_first in first_row_flags
    }
    base_aggregates = (
        enriched.withColumns(flag_columns)
        .groupBy(
            *dimensions, when(hot_keys.is_hot, col("customer_id")).alias("hot_customer")
        )
        .agg(
            count("*").alias("rows"),
            money_sum("amount").alias("amount"),
            array(*map(count_if, flag_columns)).alias("customers"),
        )
    )
    non_hot_customer_count = null_to_zero(F.sum(get("customers", "rolled_up")))

    grand_total = models.sparkSession.range(1).select(
        lit(2 ** len(dimensions) - 1).alias("rolled_up")
    )
    return (
        union_by_name([in_every_subtotal(base_aggregates, dimensions), grand_total])
        .groupBy("rolled_up", *dimensions)
        .agg(
            null_to_zero(F.sum("rows")).alias("transaction_count"),
            money_sum("amount").alias("revenue"),
            (non_hot_customer_count + count_distinct("hot_customer")).alias(
                "customer_count"
            ),
        )
    )


def scorecard(
    models: DataFrame, transactions: DataFrame, reviews: DataFrame, services: DataFrame
) -> DataFrame:
    """Summarize list price, sales, ratings and service cost per model name.

    Each table is pre-aggregated by model, so the joins are one-to-one and have no hot keys.
    """

    def aggregate_by_model(rows: DataFrame, **aggregations: Column) -> DataFrame:
        agg_exprs = (expr.alias(name) for name, expr in aggregations.items())
        return rows.groupBy(col("model_id").alias("id")).agg(*agg_exprs)

    row_count = count("*")
    sales_stats = aggregate_by_model(
        transactions, sales=row_count, paid=F.sum("amount")
    )
    review_stats = aggregate_by_model(
        reviews, reviews=row_count, ratings=count("rating"), stars=F.sum("rating")
    )
    service_stats = aggregate_by_model(services, visits=row_count, cost=F.sum("cost"))
    return (
        models.join(sales_stats, "id", "left")
        .join(review_stats, "id", "left")
        .join(service_stats, "id", "left")
        .groupBy("model_name")
        .agg(
            row_count.alias("model_count"),
            (F.sum("price").cast("double") / count("price")).alias("avg_price"),
            null_to_zero(F.sum("sales")).alias("transaction_count"),
            money_sum("paid").alias("revenue"),
            null_to_zero(F.sum("reviews")).alias("review_count"),
            (F.sum("stars") / F.sum("ratings")).alias("avg_rating"),
            null_to_zero(F.sum("visits")).alias("service_count"),
            money_sum("cost").alias("service_cost"),
        )
    )


def monthly_service_costs(services: DataFrame, models: DataFrame) -> DataFrame:
    """Compute service count, total cost and exact median cost per model name and month.

    The median comes from a cumulative cost histogram, so no task holds all of a group's values.
    """
    group_keys = ["model_name", "service_month"]
    histogram = (
        with_model_name(services, models, "left")
        .groupBy(
            "model_name", trunc("service_date", "month").alias("service_month"), "cost"
        )
        .agg(count("*").alias("visits"))
    )
    cost, visits = col("cost"), col("visits")
    visits_with_cost = when(cost.isNotNull(), visits)
    cumulative = Sequences.by_value(histogram, cost, per=group_keys).with_columns(
        so_far=running_sum(visits_with_cost), costed=sequence_sum(visits_with_cost)
    )
    lower_median = F.min(when(col("so_far") * 2 >= col("costed"), cost))
    upper_median = F.min(when(col("so_far") * 2 > col("costed"), cost))
    return cumulative.rows.groupBy(*group_keys).agg(
        F.sum(visits).alias("service_count"),
        money_sum(cost * visits).alias("total_cost"),
        ((lower_median + upper_median).cast("double") / 2).alias("median_cost"),
    )


def rolling_revenue(lake_transactions: DataFrame) -> DataFrame:
    """Compute daily sales and rolling totals over seven calendar days per model and load date.

    Transactions are attributed to their first load date, so reloads do not inflate later days.
    """
    daily_sales = (
        keep_earliest_loads(lake_transactions)
        .distinct()
        .filter(col("model_id").isNotNull())
        .groupBy("model_id", *DAY_COLUMNS)
        .agg(
            count("*").alias("transaction_count"),
            null_to_zero(money_sum("amount")).alias("revenue"),
        )
        .select(
            "model_id", load_date().alias("load_date"), "transaction_count", "revenue"
        )
        .filter(col("load_date").isNotNull())
    )
    model_window = Window.partitionBy("model_id").orderBy(unix_date("load_date"))
    rolling_window = model_window.rangeBetween(1 - DAYS_PER_WEEK, Window.currentRow)
    return daily_sales.select(
        "*",
        F.sum("transaction_count").over(rolling_window).alias("count_7d"),
        F.sum("revenue")
        .over(rolling_window)
        .cast(MONEY_TOTAL_TYPE)
        .alias("revenue_7d"),
    )


def bought_together(transactions: DataFrame, models: DataFrame) -> DataFrame:
    """Find pairs of model names with common buyers. A ``lift`` of 1 indicates independence."""
    # Baskets are deduplicated by model name, however many purchases a customer makes. A basket of
    # n names yields n(n-1)/2 pairs, so baskets stay small even when the result is very large.
    baskets = written(
        purchases_with_model_name(transactions, models)
        .groupBy("customer_id")
        .agg(sort_array(collect_set("model_name")).alias("items"))
        .select("items")
    )
    buyer_counts = (
        baskets.select(explode("items").alias("name")).groupBy("name").count()
    )
    pairs = (
        count_cooccurrences(baskets)
        .toDF("name_a", "name_b", "buyers_both")
        .join(buyer_counts.toDF("name_a", "buyers_a"), "name_a")
        .join(buyer_counts.toDF("name_b", "buyers_b"), "name_b")
    )
    customer_count = baskets.agg(count("*")).scalar()
    buyer_count_product = col("buyers_a").cast("double") * col("buyers_b")
    lift = col("buyers_both").cast("double") * customer_count / buyer_count_product
    return pairs.select(
        "name_a", "name_b", "buyers_both", "buyers_a", "buyers_b", lift.alias("lift")
    )
