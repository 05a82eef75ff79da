"""DuckDB reference SQL for the maintenance queries, run against the exported tables."""

from forecourt.plans.warehouse.sql import REVIEW_FACTS

MISSED_REVIEWS = """
SELECT *, 2024 AS year, 2 AS month, 12 AS day
FROM src_reviews ANTI JOIN lake_reviews USING (id)
WHERE id < (SELECT max(id) FROM lake_reviews)
"""

CORRECTED_REVIEWS = """
SELECT src_reviews.*, year, month, day FROM src_reviews JOIN lake_reviews USING (id)
"""

TRANSACTIONS_BY_STORE = """
SELECT if((year, month, day) < (2024, 1, 13), 'archive', 'lake') AS store, * FROM lake_transactions
"""

DEDUPLICATED_TRANSACTIONS = """
SELECT * FROM lake_transactions
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY year, month, day, customer_id NULLS LAST, model_id NULLS LAST, amount NULLS LAST,
             payment_method NULLS LAST, transaction_type NULLS LAST
) = 1
"""

FACTS_OF_DEDUPLICATED_REVIEWS = f"""
WITH lake_reviews AS (
    SELECT * FROM main.lake_reviews
    QUALIFY row_number() OVER (
        PARTITION BY id
        ORDER BY year, month, day, customer_id NULLS LAST, model_id NULLS LAST, rating NULLS LAST,
                 comment NULLS LAST
    ) = 1
)
{REVIEW_FACTS}
"""

PURGE_COUNTS = "UNION ALL".join(
    f"""
SELECT '{table}' AS table_name, year, month, day, count(*) AS rows_before,
       count(gone.id) AS rows_removed, count(*) - count(gone.id) AS rows_after
FROM {table} t
LEFT JOIN (SELECT id FROM lake_customers EXCEPT SELECT id FROM src_customers) gone
  ON gone.id = t.{key}
GROUP BY year, month, day
"""
    for table, key in (
        ("lake_customers", "id"),
        ("lake_transactions", "customer_id"),
        ("lake_reviews", "customer_id"),
    )
)

LATEST_CUSTOMERS = """
SELECT *, count(*) OVER (PARTITION BY id) AS rows_seen FROM lake_customers
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY year DESC, month DESC, day DESC, customer_name DESC NULLS LAST,
             address DESC NULLS LAST, email DESC NULLS LAST, phone_number DESC NULLS LAST
) = 1
"""

MERGED_CUSTOMERS = f"""
WITH dimension AS (
    SELECT id, customer_name, address, email, phone_number FROM ({LATEST_CUSTOMERS})
)
SELECT *, 'unchanged' AS merge_action FROM (FROM src_customers INTERSECT FROM dimension)
UNION ALL
SELECT *, if(id IN (SELECT id FROM dimension), 'updated', 'inserted')
FROM (FROM src_customers EXCEPT FROM dimension)
UNION ALL
SELECT *, 'deleted' FROM dimension ANTI JOIN src_customers USING (id)
"""

PRICE_HISTORY = """
WITH states AS (
    SELECT id AS model_id, try(make_date(year, month, day)) AS valid_from, model_name, price
    FROM lake_car_models WHERE year BETWEEN 1 AND 9999 AND valid_from IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, year, month, day
                               ORDER BY price DESC NULLS LAST, model_name DESC NULLS LAST) = 1
), starts AS (
    SELECT * FROM states
    WINDOW dates AS (PARTITION BY model_id ORDER BY valid_from)
    QUALIFY row_number() OVER dates = 1
         OR model_name IS DISTINCT FROM lag(model_name) OVER dates
         OR price IS DISTINCT FROM lag(price) OVER dates
)
SELECT model_id, (row_number() OVER dates)::INTEGER AS version_number, model_name, price,
       valid_from, lead(valid_from) OVER dates AS valid_to
FROM starts
WINDOW dates AS (PARTITION BY model_id ORDER BY valid_from)
"""
