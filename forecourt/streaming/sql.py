"""DuckDB SQL for the expected results of the streaming queries once all rows are processed."""

from forecourt.plans.dashboards.sql import WORD, top_n_sql
from forecourt.plans.maintenance.sql import LATEST_CUSTOMERS
from forecourt.plans.warehouse.sql import TRANSACTION_FACTS

STREAMED_TRANSACTION_FACTS = TRANSACTION_FACTS

CURRENT_CUSTOMERS = LATEST_CUSTOMERS

UNSEEN_TRANSACTIONS = """
SELECT *, 2024 AS year, 2 AS month, 12 AS day
FROM src_transactions ANTI JOIN lake_transactions USING (id)
"""

DAILY_KPIS = """
SELECT year, month, day, payment_method, count(*) AS transaction_count,
       sum(amount)::DECIMAL(20, 2) AS revenue
FROM (SELECT DISTINCT * FROM lake_transactions) GROUP BY ALL
"""

MODEL_RATINGS = """
SELECT model_name, count(*) AS review_count, count(rating) AS rated_count, avg(rating) AS avg_rating
FROM src_reviews r JOIN src_car_models m ON m.id = r.model_id GROUP BY ALL
"""

_DAILY_WORDS = f"""
SELECT *, count(*) AS frequency
FROM (SELECT year, month, day, {WORD} FROM lake_reviews) GROUP BY ALL
"""

DAILY_WORD_CLOUDS = f"""
SELECT year, month, day, place, word, frequency
FROM ({top_n_sql(_DAILY_WORDS, "frequency DESC, word", 50, "year, month, day")})
"""

SAME_DAY_REVIEWS = """
SELECT customer_id, model_id, year, month, day, count(DISTINCT t.id) AS purchase_count,
       count(DISTINCT r.id) AS review_count, min(rating) AS lowest_rating
FROM lake_transactions t JOIN lake_reviews r USING (customer_id, model_id, year, month, day)
WHERE transaction_type = 'purchase' GROUP BY ALL
"""
