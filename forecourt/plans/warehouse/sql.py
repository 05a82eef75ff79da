"""Reference DuckDB SQL for the warehouse queries, run against the exported tables."""


def same_day_join_sql(table: str, prefix: str = "lake") -> str:
    """Return SQL that joins ``table`` to customer and model names on id and load day."""
    return f"""
SELECT f.*, c.customer_name, m.model_name
FROM {prefix}_{table} f
JOIN {prefix}_customers c
  ON c.id = f.customer_id AND c.year = f.year AND c.month = f.month AND c.day = f.day
JOIN {prefix}_car_models m
  ON m.id = f.model_id AND m.year = f.year AND m.month = f.month AND m.day = f.day
"""


def _name_as_of_sql(table: str, role: str, day: str) -> str:
    return f"""(
    SELECT d.{role}_name FROM {table} d
    WHERE d.id = f.{role}_id AND [d.year, d.month, d.day] <= {day}
    ORDER BY d.year DESC, d.month DESC, d.day DESC, d.{role}_name DESC NULLS LAST LIMIT 1
) AS {role}_name"""


def _ready_day_sql(table: str) -> str:
    return f"""
SELECT f.*, {_name_as_of_sql("lake_customers", "customer", "f.ready")},
       {_name_as_of_sql("lake_car_models", "model", "f.ready")}
FROM (
    SELECT r.*, greatest([r.year, r.month, r.day], c.since, m.since) AS ready
    FROM {table} r
    JOIN (SELECT id, min([year, month, day]) AS since FROM lake_customers GROUP BY id) c
      ON c.id = r.customer_id
    JOIN (SELECT id, min([year, month, day]) AS since FROM lake_car_models GROUP BY id) m
      ON m.id = r.model_id
) f
"""


def _key_status_sql(table: str, role: str) -> str:
    subquery_prefix = (
        f"SELECT 1 FROM {table} d WHERE d.id = f.{role}_id AND [d.year, d.month, d.day]"
    )
    return f"""
CASE WHEN f.{role}_id IS NULL THEN 'null_key'
     WHEN EXISTS ({subquery_prefix} = [f.year, f.month, f.day]) THEN 'same_day'
     WHEN EXISTS ({subquery_prefix} < [f.year, f.month, f.day]) THEN 'earlier'
     WHEN EXISTS ({subquery_prefix} > [f.year, f.month, f.day]) THEN 'later'
     ELSE 'unknown' END AS {role}_status"""


SALES = same_day_join_sql("transactions")
RATINGS = same_day_join_sql("reviews")

_TRANSACTION_COLUMNS = """
customer_id, customer_name, model_id, model_name, id AS transaction_id, amount, payment_method,
year AS transaction_year, month AS transaction_month, day AS transaction_day
"""
_REVIEW_COLUMNS = """
customer_id, customer_name, model_id, model_name, id AS review_id, rating, comment,
year AS review_year, month AS review_month, day AS review_day
"""

TRANSACTION_FACTS = f"SELECT {_TRANSACTION_COLUMNS} FROM ({SALES})"

REVIEW_FACTS = f"SELECT {_REVIEW_COLUMNS} FROM ({RATINGS})"

TRANSACTION_FACTS_OF_DAY = (
    f"{TRANSACTION_FACTS} WHERE year = 2024 AND month = 2 AND day = 10"
)

FACTS_OF_ONE_DAY = f"""
SELECT fact, id AS fact_id, customer_id, customer_name, model_id, model_name,
       amount, payment_method, rating, comment, year, month, day
FROM (SELECT 'transaction' AS fact, * FROM ({SALES})
      UNION ALL BY NAME
      SELECT 'review' AS fact, * FROM ({RATINGS}))
WHERE year = 2024 AND month = 2 AND day = 10
"""

TRANSACTION_FACTS_AS_OF = f"""
SELECT {_TRANSACTION_COLUMNS} FROM ({_ready_day_sql("lake_transactions")})
WHERE ready = [year, month, day]
"""

REVIEW_FACTS_AS_OF = f"""
SELECT {_REVIEW_COLUMNS} FROM ({_ready_day_sql("lake_reviews")})
WHERE ready = [year, month, day]
"""

RELEASED_REVIEWS = f"""
SELECT {_REVIEW_COLUMNS}, ready[1] AS ready_year, ready[2] AS ready_month, ready[3] AS ready_day
FROM ({_ready_day_sql("lake_reviews")})
"""

DROPPED_FACTS = f"""
SELECT * FROM (
    SELECT f.*, {_key_status_sql("lake_customers", "customer")}, {_key_status_sql("lake_car_models", "model")}
    FROM (SELECT 'transaction' AS fact, id AS fact_id, customer_id, model_id, year, month, day
          FROM lake_transactions
          UNION ALL
          SELECT 'review', id, customer_id, model_id, year, month, day FROM lake_reviews) f
)
WHERE customer_status <> 'same_day' OR model_status <> 'same_day'
"""

RECONCILIATION = """
WITH yields AS (
    SELECT year, month, day, coalesce(amount, 0) AS amount,
           (SELECT count(*) FROM lake_customers c WHERE c.id = t.customer_id
               AND c.year = t.year AND c.month = t.month AND c.day = t.day)
         * (SELECT count(*) FROM lake_car_models m WHERE m.id = t.model_id
               AND m.year = t.year AND m.month = t.month AND m.day = t.day) AS k
    FROM lake_transactions t
)
SELECT year, month, day,
       count(*) AS lake_rows,
       sum(amount)::DECIMAL(20, 2) AS lake_amount,
       count(*) FILTER (k = 0) AS dropped_rows,
       sum(if(k = 0, amount, 0))::DECIMAL(20, 2) AS dropped_amount,
       sum(if(k > 1, k - 1, 0))::BIGINT AS extra_rows,
       sum(if(k > 1, (k - 1) * amount, 0))::DECIMAL(20, 2) AS extra_amount,
       sum(k)::BIGINT AS fact_rows,
       sum(k * amount)::DECIMAL(20, 2) AS fact_amount
FROM yields GROUP BY ALL
"""

SALES_SUMMARY = f"""
SELECT model_name, payment_method, count(*) AS transaction_count,
       sum(amount)::DECIMAL(20, 2) AS revenue, count(DISTINCT [year, month, day]) AS active_days
FROM ({SALES}) GROUP BY ALL
"""
