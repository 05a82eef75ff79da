"""DuckDB reference queries for the exact reports, run against the exported tables."""

from forecourt.plans.dashboards.sql import WORD, top_n_sql, format_whole_number_sql
from forecourt.plans.warehouse.sql import RATINGS, SALES


def _top_and_bottom_sql(
    source_sql: str, measure: str, tiebreakers: str, partition_by: str
) -> str:
    top = top_n_sql(
        source_sql, f"{measure} DESC NULLS LAST, {tiebreakers}", 5, partition_by
    )
    bottom = top_n_sql(
        source_sql, f"{measure} NULLS FIRST, {tiebreakers}", 5, partition_by
    )
    return f"SELECT 'top' AS side, * FROM ({top}) UNION ALL SELECT 'bottom', * FROM ({bottom})"


_REVENUE = "sum(amount)::DECIMAL(20, 2) AS revenue"

_FIRST_LOADS = """
SELECT DISTINCT *, if(year BETWEEN 1 AND 9999, try(make_date(year, month, day)), NULL) AS load_date
FROM lake_transactions
QUALIFY rank() OVER (PARTITION BY id ORDER BY year, month, day) = 1
"""

KPI_HISTORY = f"""
SELECT *, (sum(revenue) OVER (ORDER BY year, month, day))::DECIMAL(20, 2) AS running_revenue,
       {format_whole_number_sql("revenue")} AS revenue_text,
       format('{{:,}}', transaction_count) AS count_text
FROM (SELECT year, month, day, {_REVENUE}, count(*) AS transaction_count
      FROM ({SALES}) GROUP BY ALL)
"""

_DAILY_REVENUE = (
    f"SELECT year, month, day, model_name, {_REVENUE} FROM ({SALES}) GROUP BY ALL"
)

REVENUE_LEADERS_BY_DAY = f"""
SELECT year, month, day, side, place, model_name, revenue
FROM ({_top_and_bottom_sql(_DAILY_REVENUE, "revenue", "model_name NULLS LAST", "year, month, day")})
"""

REVENUE_CONCENTRATION = f"""
SELECT model_name, (row_number() OVER ranking)::INTEGER AS place, revenue,
       revenue::DOUBLE * 100 / whole AS pct,
       if(revenue IS NULL, NULL, (sum(revenue) OVER ranking)::DOUBLE * 100 / whole)
           AS cumulative_pct
FROM (SELECT model_name, {_REVENUE}, nullif(sum(sum(amount)) OVER (), 0)::DOUBLE AS whole
      FROM ({SALES}) GROUP BY model_name)
WINDOW ranking AS (ORDER BY revenue DESC NULLS LAST, model_name NULLS LAST)
"""

PAYMENT_MIX = f"""
SELECT year, month, day, payment_method, count(*) AS transaction_count,
       count(*) * 100 / sum(count(*)) OVER (PARTITION BY year, month, day) AS pct
FROM ({SALES}) GROUP BY year, month, day, payment_method
"""

MOST_SOLD_BY_MONTH = f"""
WITH places AS (
    SELECT year, month,
           (row_number() OVER (PARTITION BY year, month
                               ORDER BY count(*) DESC, model_name NULLS LAST))::INTEGER AS place,
           model_name, count(*) AS transaction_count
    FROM ({SALES}) GROUP BY year, month, model_name
)
SELECT p.*, earlier.place AS previous_place
FROM places p
LEFT JOIN places earlier
  ON earlier.model_name IS NOT DISTINCT FROM p.model_name
 AND earlier.year * 12 + earlier.month + 1 = p.year * 12 + p.month
WHERE p.place <= 10
"""

RATING_SHARES_BY_MODEL = f"""
SELECT model_name, rating, count(*) AS review_count,
       count(*) * 100 / sum(count(*)) OVER (PARTITION BY model_name) AS pct
FROM ({RATINGS}) GROUP BY model_name, rating
"""

_MONTHLY_RATINGS = f"""
SELECT year, month, model_name, avg(rating) AS avg_rating, count(*) AS review_count
FROM ({RATINGS}) GROUP BY ALL
"""
_RATING_TIEBREAKERS = "review_count DESC, model_name NULLS LAST"

RATING_LEADERS_BY_MONTH = f"""
SELECT year, month, side, place, model_name, avg_rating, review_count
FROM ({_top_and_bottom_sql(_MONTHLY_RATINGS, "avg_rating", _RATING_TIEBREAKERS, "year, month")})
"""

VOCABULARY = f"""
SELECT word, count(*) AS frequency, count(DISTINCT id) AS review_count
FROM (SELECT id, {WORD} FROM ({RATINGS})) GROUP BY ALL
"""

_WORDS_BY_MODEL = f"""
SELECT *, count(*) AS frequency FROM (SELECT model_name, {WORD} FROM ({RATINGS})) GROUP BY ALL
"""

WORD_CLOUDS_BY_MODEL = f"""
SELECT model_name, place, word, frequency
FROM ({top_n_sql(_WORDS_BY_MODEL, "frequency DESC, word", 50, "model_name")})
"""

REVIEWS_WITH_PRIOR_PURCHASES = """
SELECT *, purchase_count > 0 AS verified
FROM (
    SELECT id AS review_id, customer_id, model_id, rating, year, month, day,
           (SELECT count(DISTINCT t.id) FROM lake_transactions t
            WHERE t.transaction_type = 'purchase'
              AND t.customer_id = r.customer_id AND t.model_id = r.model_id
              AND [t.year, t.month, t.day] <= [r.year, r.month, r.day]) AS purchase_count
    FROM lake_reviews r
)
"""

SALES_CUBE = f"""
SELECT grouping(model_name, payment_method, transaction_type)::INTEGER AS rolled_up,
       model_name, payment_method, transaction_type, count(*) AS transaction_count, {_REVENUE},
       count(DISTINCT customer_id) AS customer_count
FROM src_transactions t LEFT JOIN src_car_models m ON m.id = t.model_id
GROUP BY CUBE (model_name, payment_method, transaction_type)
"""

SCORECARD = f"""
WITH activity AS (
    SELECT 'model' AS kind, id AS model_id, price FROM src_car_models
    UNION ALL BY NAME SELECT 'sale' AS kind, model_id, amount FROM src_transactions
    UNION ALL BY NAME SELECT 'review' AS kind, model_id, rating FROM src_reviews
    UNION ALL BY NAME SELECT 'visit' AS kind, model_id, cost FROM src_service_history
)
SELECT model_name, count(*) FILTER (kind = 'model') AS model_count, avg(a.price) AS avg_price,
       count(*) FILTER (kind = 'sale') AS transaction_count, {_REVENUE},
       count(*) FILTER (kind = 'review') AS review_count, avg(rating) AS avg_rating,
       count(*) FILTER (kind = 'visit') AS service_count,
       sum(cost)::DECIMAL(20, 2) AS service_cost
FROM activity a JOIN src_car_models m ON m.id = a.model_id
GROUP BY ALL
"""

MONTHLY_SERVICE_COSTS = """
SELECT model_name, date_trunc('month', service_date)::DATE AS service_month,
       count(*) AS service_count, sum(cost)::DECIMAL(20, 2) AS total_cost,
       median(cost::DOUBLE) AS median_cost
FROM src_service_history s LEFT JOIN src_car_models m ON m.id = s.model_id
GROUP BY ALL
"""

ROLLING_REVENUE = f"""
WITH daily AS (
    SELECT model_id, load_date, count(*) AS transaction_count,
           coalesce(sum(amount), 0)::DECIMAL(20, 2) AS revenue
    FROM ({_FIRST_LOADS}) WHERE model_id IS NOT NULL AND load_date IS NOT NULL GROUP BY ALL
)
SELECT d.*, sum(w.transaction_count)::BIGINT AS count_7d,
       sum(w.revenue)::DECIMAL(20, 2) AS revenue_7d
FROM daily d
JOIN daily w ON w.model_id = d.model_id AND w.load_date BETWEEN d.load_date - 6 AND d.load_date
GROUP BY ALL
"""

BOUGHT_TOGETHER = """
WITH bought AS (
    SELECT *, count(*) OVER (PARTITION BY model_name) AS buyers
    FROM (SELECT DISTINCT customer_id, model_name
          FROM src_transactions t JOIN src_car_models m ON m.id = t.model_id
          WHERE transaction_type = 'purchase'
            AND customer_id IS NOT NULL AND model_name IS NOT NULL)
)
SELECT a.model_name AS name_a, b.model_name AS name_b, count(*) AS buyers_both,
       a.buyers AS buyers_a, b.buyers AS buyers_b,
       count(*) * (SELECT count(DISTINCT customer_id) FROM bought) / (a.buyers * b.buyers) AS lift
FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.model_name < b.model_name
GROUP BY a.model_name, b.model_name, a.buyers, b.buyers
"""

CUSTOMER_SUMMARY = """
SELECT c.id AS customer_id, customer_name,
       (SELECT count(*) FROM src_transactions t WHERE t.customer_id = c.id) AS transaction_count,
       (SELECT sum(amount)::DECIMAL(20, 2) FROM src_transactions t WHERE t.customer_id = c.id)
           AS total_spent,
       (SELECT count(DISTINCT model_id) FROM src_transactions t WHERE t.customer_id = c.id)
           AS model_count,
       (SELECT payment_method FROM src_transactions t
        WHERE t.customer_id = c.id AND payment_method IS NOT NULL
        GROUP BY payment_method ORDER BY count(*) DESC, payment_method LIMIT 1)
           AS usual_payment_method,
       (SELECT count(*) FROM src_reviews r WHERE r.customer_id = c.id) AS review_count,
       (SELECT avg(rating) FROM src_reviews r WHERE r.customer_id = c.id) AS avg_rating
FROM src_customers c
"""

ACCOUNT_STATEMENTS = """
SELECT id AS transaction_id, customer_id, amount, row_number() OVER visits AS visit_number,
       lag(id) OVER visits AS previous_id,
       (sum(coalesce(amount, 0)) OVER visits)::DECIMAL(20, 2) AS running_spent
FROM src_transactions WHERE customer_id IS NOT NULL
WINDOW visits AS (PARTITION BY customer_id ORDER BY id)
"""

COHORT_RETENTION = f"""
WITH weeks AS (
    SELECT customer_id, date_trunc('week', load_date)::DATE AS week
    FROM ({_FIRST_LOADS}) WHERE customer_id IS NOT NULL AND load_date IS NOT NULL
), cohorts AS (
    SELECT customer_id, min(week) AS cohort_week,
           count(*) OVER (PARTITION BY min(week)) AS cohort_size
    FROM weeks GROUP BY customer_id
)
SELECT cohort_week, ((week - cohort_week) // 7)::INTEGER AS weeks_since,
       count(DISTINCT customer_id) AS active_customers, cohort_size,
       count(DISTINCT customer_id) * 100 / cohort_size AS pct
FROM weeks JOIN cohorts USING (customer_id)
GROUP BY cohort_week, weeks_since, cohort_size
"""
