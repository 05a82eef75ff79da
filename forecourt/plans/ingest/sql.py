"""DuckDB reference SQL for the ingest queries, run against the exported tables."""


def new_rows_sql(table: str) -> str:
    """Return SQL for the rows of ``table`` that an ingest on 2024-02-12 appends to the lake."""
    return f"""
SELECT *, 2024 AS year, 2 AS month, 12 AS day
FROM src_{table}
WHERE id > (SELECT coalesce(max(id), 0) FROM lake_{table})
"""


def _run_summary_sql(table: str, lake_relation: str) -> str:
    return f"""
SELECT '{table}' AS table_name, mark AS watermark_before, count(s.id) AS rows_appended,
       held + count(s.id) AS lake_rows, coalesce(max(s.id), mark) AS watermark_after
FROM (SELECT coalesce(max(id), 0) AS mark, count(*) AS held FROM {lake_relation})
LEFT JOIN src_{table} s ON s.id > mark
GROUP BY mark, held
"""


NEW_TRANSACTIONS = new_rows_sql("transactions")

PENDING_TRANSACTIONS = f"SELECT * EXCLUDE (year, month, day) FROM ({NEW_TRANSACTIONS})"

FIRST_SERVICE_LOAD = """
SELECT *, 2024 AS year, 2 AS month, 12 AS day FROM src_service_history WHERE id > 0
"""

INGEST_SUMMARY = "UNION ALL".join(
    [
        _run_summary_sql(table, f"lake_{table}")
        for table in ("customers", "car_models", "transactions", "reviews")
    ]
    + [
        _run_summary_sql(table, "(SELECT 0::BIGINT AS id WHERE false)")
        for table in ("service_history", "suppliers", "employees")
    ]
)
