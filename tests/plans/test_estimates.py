"""Tests that compare sketch-based estimates with exact results."""

from bisect import bisect_left, bisect_right

from forecourt.plans.dashboards.sql import WORD
from forecourt.plans.reports import queries
from forecourt.plans.reports.estimates import PERCENTILES
from tests.support.rows import run_sql

EXACT_CUSTOMER_COUNTS_SQL = """
SELECT year, month, day, count(*), count(DISTINCT customer_id)
FROM lake_transactions WHERE customer_id IS NOT NULL
GROUP BY GROUPING SETS ((year, month, day), (year, month), ())
"""

SORTED_AMOUNTS_SQL = """
SELECT model_name, list(amount ORDER BY amount)
FROM src_transactions t JOIN src_car_models m ON m.id = t.model_id
WHERE amount IS NOT NULL GROUP BY ALL
"""

EXACT_WORD_COUNTS_SQL = (
    f"SELECT word, count(*) FROM (SELECT {WORD} FROM lake_reviews) GROUP BY ALL"
)


def test_approx_distinct_customers_is_within_ten_percent(spark, export):
    exact_counts = {
        row[:3]: row[3:]
        for row in run_sql(export, EXACT_CUSTOMER_COUNTS_SQL).fetchall()
    }
    for row in queries.approx_distinct_customers(spark, export).collect():
        row_count, customer_count = exact_counts.pop((row.year, row.month, row.day))
        assert row.period == ("day" if row.day else "month" if row.month else "all")
        assert row.row_count == row_count
        assert abs(row.customer_estimate - customer_count) <= max(
            customer_count / 10, 2
        )
    assert not exact_counts


def test_approx_quantiles_are_observed_amounts_within_rank_tolerance(spark, export):
    amounts = dict(run_sql(export, SORTED_AMOUNTS_SQL).fetchall())
    quantiles = queries.approx_amount_quantiles(spark, export).collect()
    assert (
        len(quantiles)
        == len({row[:2] for row in quantiles})
        == len(amounts) * len(PERCENTILES)
    )
    for model, pct, count, amount in quantiles:
        min_rank = bisect_left(amounts[model], amount) + 1
        max_rank = bisect_right(amounts[model], amount)
        tolerance = count / 100 + 1
        assert count == len(amounts[model]) and min_rank <= max_rank
        assert min_rank - tolerance <= count * pct / 100 <= max_rank + tolerance


def test_approx_frequent_words_includes_heavy_hitters_and_excludes_rare_words(
    spark, export
):
    exact_counts = dict(run_sql(export, EXACT_WORD_COUNTS_SQL).fetchall())
    total = sum(exact_counts.values())
    result = queries.approx_frequent_words(spark, export).collect()
    assert {word for word in exact_counts if exact_counts[word] >= total / 500} <= {
        row.word for row in result
    }
    for word, estimate, total_words in result:
        assert total_words == total
        assert abs(estimate - exact_counts[word]) <= total / 1000 <= exact_counts[word]
