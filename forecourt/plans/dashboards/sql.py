"""DuckDB reference SQL for the dashboard queries, run against the exported tables."""

from forecourt.plans.ingest.sql import new_rows_sql
from forecourt.plans.warehouse.sql import (
    RATINGS,
    REVIEW_FACTS,
    SALES,
    TRANSACTION_FACTS,
    same_day_join_sql,
)

STAR_TABLE_NAMES = ("customers", "car_models", "transactions", "reviews")

WORD = r"unnest(regexp_split_to_array(comment, '[\x09-\x0D ]+')) AS word"


def latest_day_sql(query: str, prefix: str = "") -> str:
    """Return SQL that filters ``query`` to its latest day."""
    order_by = ", ".join(f"{prefix}{part} DESC" for part in ("year", "month", "day"))
    return f"SELECT * FROM ({query}) QUALIFY rank() OVER (ORDER BY {order_by}) = 1"


def top_n_sql(query: str, order_by: str, limit: int, per: str = "") -> str:
    """Return SQL for the top ``limit`` rows, overall or ``per`` group, with rank as ``place``."""
    partition_clause = f"PARTITION BY {per}" if per else ""
    return f"""
SELECT *, (row_number() OVER ({partition_clause} ORDER BY {order_by}))::INTEGER AS place
FROM ({query}) QUALIFY place <= {limit}
"""


def _shares_sql(query: str, measure: str) -> str:
    total = f"nullif(sum({measure}) OVER (), 0)::DOUBLE"
    return f"SELECT *, {measure}::DOUBLE * 100 / {total} AS pct FROM ({query})"


def _sales_panels(facts: str) -> dict[str, str]:
    aggregates = "sum(amount)::DECIMAL(20, 2) AS revenue, count(*) AS transaction_count"
    by_model = f"SELECT model_name, {aggregates} FROM ({facts}) GROUP BY ALL"
    by_payment_method = (
        f"SELECT payment_method, {aggregates} FROM ({facts}) GROUP BY ALL"
    )
    return {
        "total": f"SELECT {aggregates} FROM ({facts})",
        "top_revenue": top_n_sql(
            by_model, "revenue DESC NULLS LAST, model_name NULLS LAST", 5
        ),
        "bottom_revenue": top_n_sql(
            by_model, "revenue NULLS FIRST, model_name NULLS LAST", 5
        ),
        "top_count": top_n_sql(
            by_model, "transaction_count DESC, model_name NULLS LAST", 10
        ),
        "revenue_share": _shares_sql(by_model, "revenue"),
        "payment_share": _shares_sql(by_payment_method, "transaction_count"),
    }


def _rating_panels(facts: str) -> dict[str, str]:
    by_rating = f"SELECT rating, count(*) AS review_count FROM ({facts}) GROUP BY ALL"
    by_model = f"""
SELECT model_name, avg(rating) AS avg_rating, count(*) AS review_count FROM ({facts}) GROUP BY ALL
"""
    by_word = f"SELECT word, count(*) AS frequency FROM (SELECT {WORD} FROM ({facts})) GROUP BY ALL"
    tiebreakers = "review_count DESC, model_name NULLS LAST"
    return {
        "rating_share": _shares_sql(by_rating, "review_count"),
        "top_rated": top_n_sql(
            by_model, f"avg_rating DESC NULLS LAST, {tiebreakers}", 5
        ),
        "bottom_rated": top_n_sql(
            by_model, f"avg_rating NULLS FIRST, {tiebreakers}", 5
        ),
        "top_words": top_n_sql(by_word, "frequency DESC, word", 50),
    }


def _union_panels(panels: dict[str, str]) -> str:
    selects = (
        f"SELECT '{name}' AS panel, * FROM ({query})" for name, query in panels.items()
    )
    return " UNION ALL BY NAME ".join(selects)


def format_whole_number_sql(amount: str) -> str:
    """Return SQL that formats ``amount`` as an integer with commas, rounding half to even."""
    integer_part = f"floor(abs({amount}))::BIGINT"
    fraction = f"abs({amount}) % 1"
    round_up = f"{fraction} > 0.5 OR ({fraction} = 0.5 AND {integer_part} % 2 = 1)"
    return f"if({amount} < 0, '-', '') || format('{{:,}}', {integer_part} + if({round_up}, 1, 0))"


_ALL_SALES = _sales_panels(SALES)
_ALL_RATINGS = _rating_panels(RATINGS)

HIGHEST_REVENUE = _ALL_SALES["top_revenue"]
LOWEST_REVENUE = _ALL_SALES["bottom_revenue"]
MOST_SOLD = _ALL_SALES["top_count"]
REVENUE_SHARES = _ALL_SALES["revenue_share"]
PAYMENT_SHARES = _ALL_SALES["payment_share"]
RATING_SHARES = _ALL_RATINGS["rating_share"]
BEST_RATED = _ALL_RATINGS["top_rated"]
WORST_RATED = _ALL_RATINGS["bottom_rated"]
WORD_CLOUD = f"SELECT place, word, frequency FROM ({_ALL_RATINGS['top_words']})"

KPI_TOTALS = f"""
SELECT *, {format_whole_number_sql("revenue")} AS revenue_text,
       format('{{:,}}', transaction_count) AS count_text
FROM ({_ALL_SALES["total"]})
"""

TRANSACTION_DASHBOARD = f"""
SELECT panel, coalesce(model_name, payment_method) AS label, place, revenue, transaction_count, pct
FROM ({_union_panels(_sales_panels(latest_day_sql(SALES)))})
"""

REVIEW_DASHBOARD = f"""
SELECT panel, coalesce(rating::VARCHAR, model_name, word) AS label, place,
       coalesce(review_count, frequency) AS frequency, avg_rating, pct
FROM ({_union_panels(_rating_panels(latest_day_sql(RATINGS)))})
"""

_NIGHTLY_LOAD_CTES = ", ".join(f"""tonight_{name} AS (
    SELECT * FROM lake_{name} WHERE year = 2024 AND month = 2 AND day = 12
    UNION ALL {new_rows_sql(name)})""" for name in STAR_TABLE_NAMES)

NIGHTLY_REPORT = f"""
WITH {_NIGHTLY_LOAD_CTES}
SELECT model_name, count(*) FILTER (is_sale) AS transaction_count,
       sum(amount)::DECIMAL(20, 2) AS revenue,
       count(*) FILTER (NOT is_sale) AS review_count, avg(rating) AS avg_rating
FROM (SELECT true AS is_sale, * FROM ({same_day_join_sql("transactions", "tonight")})
      UNION ALL BY NAME
      SELECT false AS is_sale, * FROM ({same_day_join_sql("reviews", "tonight")}))
GROUP BY ALL
"""

LATEST_LAKE_TRANSACTIONS = latest_day_sql("FROM lake_transactions")

TRANSACTIONS_AT_MAX_DATE_PARTS = """
SELECT * FROM lake_transactions
WHERE [year, month, day] = (SELECT [max(year), max(month), max(day)] FROM lake_transactions)
"""

LATEST_TRANSACTION_FACTS = latest_day_sql(TRANSACTION_FACTS, "transaction_")

_LATEST_WITH_ROW_COUNT = (
    f"SELECT *, count(*) OVER () AS day_rows FROM ({LATEST_LAKE_TRANSACTIONS})"
)
_TRANSACTION_ORDER = (
    "id, customer_id, model_id, amount, payment_method, transaction_type"
)
_REVIEW_ORDER = (
    "customer_id, customer_name, model_id, model_name, review_id, rating, comment"
)

LATEST_TRANSACTIONS_PREVIEW = f"""
SELECT place, * EXCLUDE (place) FROM ({top_n_sql(_LATEST_WITH_ROW_COUNT, _TRANSACTION_ORDER, 10)})
"""

LATEST_REVIEWS_PREVIEW = f"""
SELECT place, * EXCLUDE (place) FROM ({top_n_sql(latest_day_sql(REVIEW_FACTS, "review_"), _REVIEW_ORDER, 10)})
"""

TRANSACTIONS_PER_LOAD_DAY = """
SELECT year, month, day, count(*) AS row_count FROM lake_transactions GROUP BY ALL
"""

_LATEST_DAY_RULES = {
    "newest": "max([year, month, day])",
    "separate_maxima": "[max(year), max(month), max(day)]",
}

LATEST_DAYS = "UNION ALL".join(f"""
SELECT 'lake_{name}' AS table_name, '{rule}' AS rule, d[1] AS year, d[2] AS month, d[3] AS day,
       (SELECT count(*) FROM lake_{name} t WHERE [t.year, t.month, t.day] = d) AS row_count
FROM (SELECT {day_expr} AS d FROM lake_{name})
""" for name in STAR_TABLE_NAMES for rule, day_expr in _LATEST_DAY_RULES.items())
