"""DuckDB reference SQL for the data quality checks, run against the exported tables."""

from forecourt.sources.tables import ALL_TABLES, STAR_TABLES, TEXT

_CUSTOMER_FK_CHECK = ("customer_id", "IN (SELECT id FROM src_customers)", "unknown_key")
_MODEL_FK_CHECK = ("model_id", "IN (SELECT id FROM src_car_models)", "unknown_key")
_CHECKS = {
    "src_transactions": [
        _CUSTOMER_FK_CHECK,
        _MODEL_FK_CHECK,
        ("amount", "BETWEEN 100 AND 1000", "out_of_range"),
        ("payment_method", "IN ('Cash', 'Credit Card', 'Debit Card')", "unknown_value"),
        ("transaction_type", "IN ('purchase', 'service')", "unknown_value"),
    ],
    "src_reviews": [
        _CUSTOMER_FK_CHECK,
        _MODEL_FK_CHECK,
        ("rating", "BETWEEN 1 AND 5", "out_of_range"),
    ],
    "src_service_history": [
        _MODEL_FK_CHECK,
        ("cost", "BETWEEN 50 AND 500", "out_of_range"),
    ],
    "src_car_models": [("price", "BETWEEN 10000 AND 100000", "out_of_range")],
}

VALIDATION_FAILURES = "UNION ALL".join(f"""
SELECT '{table}' AS table_name, id, '{column}' AS column_name,
       if({column} IS NULL, 'missing', '{error_code}') AS problem
FROM {table} WHERE {column} IS NULL OR NOT {column} {condition}
""" for table, checks in _CHECKS.items() for column, condition, error_code in checks)

COLUMN_PROFILES = "UNION ALL".join(f"""
SELECT '{table.source_name}' AS table_name, '{field.name}' AS column_name, count(*) AS row_count,
       count(*) - count(v) AS null_count, count(DISTINCT v) AS distinct_count,
       if({field.dataType == TEXT}, count(*) FILTER (v::VARCHAR = ''), NULL) AS empty_count,
       if({field.dataType == TEXT}, max(length(v::VARCHAR)), NULL)::INTEGER AS max_length
FROM (SELECT "{field.name}" AS v FROM {table.source_name})
""" for table in ALL_TABLES for field in table.schema)

TRANSACTION_CHANGES = """
WITH newest AS (
    SELECT * FROM lake_transactions
    QUALIFY rank() OVER (PARTITION BY id ORDER BY year DESC, month DESC, day DESC) = 1
)
SELECT s.*,
       CASE WHEN s.id IN (SELECT id FROM newest) THEN 'updated'
            WHEN s.id > (SELECT coalesce(max(id), 0) FROM newest) THEN 'new'
            ELSE 'late' END AS change_type
FROM (FROM src_transactions EXCEPT SELECT * EXCLUDE (year, month, day) FROM newest) s
UNION ALL BY NAME
SELECT DISTINCT id, 'deleted' AS change_type FROM newest ANTI JOIN src_transactions USING (id)
"""

_LAKE_IDS = " UNION ALL ".join(
    f"SELECT '{table.lake_name}' AS table_name, id, year, month, day FROM {table.lake_name}"
    for table in STAR_TABLES
)

LOAD_INVENTORY = f"""
WITH ids AS (
    SELECT *, rank() OVER (PARTITION BY table_name, id ORDER BY year, month, day) = 1 AS is_new
    FROM ({_LAKE_IDS})
), grid AS (
    SELECT unnest({[table.lake_name for table in STAR_TABLES]}) AS table_name, *
    FROM (SELECT DISTINCT year, month, day FROM ids)
)
SELECT table_name, year, month, day, count(id) AS row_count, count(DISTINCT id) AS distinct_ids,
       count(DISTINCT id) FILTER (is_new) AS new_ids, min(id) AS min_id, max(id) AS max_id,
       max(max(id)) OVER (PARTITION BY table_name ORDER BY year, month, day) AS watermark
FROM grid LEFT JOIN ids USING (table_name, year, month, day)
GROUP BY table_name, year, month, day
"""

CONSECUTIVE_DUPLICATES = """
WITH numbered AS (
    SELECT *,
           row_number() OVER (PARTITION BY customer_id ORDER BY id)
         - row_number() OVER (PARTITION BY customer_id, model_id, amount, payment_method,
                                           transaction_type ORDER BY id) AS run
    FROM src_transactions WHERE customer_id IS NOT NULL
)
SELECT id,
       min(id) OVER (PARTITION BY customer_id, model_id, amount, payment_method,
                                  transaction_type, run) AS original_id,
       customer_id, amount
FROM numbered QUALIFY original_id < id
"""

LOAD_DRIFT = """
WITH loads AS (
    SELECT *, dense_rank() OVER (ORDER BY year, month, day) AS load FROM lake_transactions
), days AS (
    SELECT load, year, month, day, count(*) AS row_count FROM loads GROUP BY ALL
), sides AS (
    SELECT d.load, l.load = d.load AS own, amount, payment_method
    FROM days d JOIN loads l ON l.load BETWEEN d.load - 7 AND d.load
), amounts AS (
    SELECT load, max(gap) AS amount_distance FROM (
        SELECT load, abs(
            sum(own::INT) OVER up_to / nullif(sum(own::INT) OVER whole, 0)
            - sum(1 - own::INT) OVER up_to / nullif(sum(1 - own::INT) OVER whole, 0)) AS gap
        FROM sides WHERE amount IS NOT NULL
        WINDOW whole AS (PARTITION BY load), up_to AS (PARTITION BY load ORDER BY amount)
    ) GROUP BY load
), methods AS (
    SELECT load, sum(gap) / 2 AS payment_distance FROM (
        SELECT load, abs(
            count_if(own) / sum(count_if(own)) OVER whole
            - count_if(NOT own) / nullif(sum(count_if(NOT own)) OVER whole, 0)) AS gap
        FROM sides GROUP BY load, payment_method WINDOW whole AS (PARTITION BY load)
    ) GROUP BY load
)
SELECT year, month, day, row_count,
       row_count / avg(row_count) OVER (ORDER BY load ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
           AS volume_ratio,
       amount_distance, payment_distance
FROM days LEFT JOIN amounts USING (load) JOIN methods USING (load)
"""
