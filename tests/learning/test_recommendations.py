from collections import Counter, defaultdict

import pytest

from forecourt.learning.queries import model_recommendations
from tests.support.rows import run_sql

PURCHASES_SQL = """
SELECT customer_id, model_name, t.id % 5 = 0 AS is_held_out
FROM src_transactions t JOIN src_car_models m ON m.id = t.model_id
WHERE transaction_type = 'purchase' AND customer_id IS NOT NULL AND model_name IS NOT NULL
"""


def get_train_test_baskets(export):
    """Return the model names each customer purchased, split into train and test sets."""
    train, test = defaultdict(set), defaultdict(set)
    for customer_id, name, is_held_out in run_sql(export, PURCHASES_SQL).fetchall():
        (test if is_held_out else train)[customer_id].add(name)
    return train, test


def get_recommendations_by_customer(spark, export):
    recommendations = defaultdict(list)
    for row in sorted(model_recommendations(spark, export).collect()):
        recommendations[row.customer_id].append(row)
    return recommendations


def test_recommends_top_five_unpurchased_models_per_customer(spark, export):
    (train, _), recommendations = get_train_test_baskets(
        export
    ), get_recommendations_by_customer(spark, export)
    catalogue = set().union(*train.values())
    assert set(recommendations) <= set(train)
    for customer_id, purchased in train.items():
        rows, candidates = recommendations[customer_id], catalogue - purchased
        assert [row.place for row in rows] == list(
            range(1, min(5, len(candidates)) + 1)
        )
        assert len({row.model_name for row in rows} & candidates) == len(rows)
        assert [row.score for row in rows] == sorted(
            (row.score for row in rows), reverse=True
        )


@pytest.mark.parametrize(("size", "least_gain"), [("medium", 0.9), ("large", 1.3)])
def test_holdout_hit_rate_relative_to_popularity_baseline(
    spark, request, size, least_gain
):
    export = request.getfixturevalue(f"{size}_export")
    (train, test), recommendations = get_train_test_baskets(
        export
    ), get_recommendations_by_customer(spark, export)
    buyer_counts = Counter(name for purchased in train.values() for name in purchased)
    bestsellers = sorted(buyer_counts, key=lambda name: (-buyer_counts[name], name))

    hits = baseline_hits = 0
    for customer_id, purchased in train.items():
        hits += sum(
            row.model_name in test[customer_id] for row in recommendations[customer_id]
        )
        candidates = [
            name for name in bestsellers[: len(purchased) + 5] if name not in purchased
        ]
        baseline_hits += len(test[customer_id].intersection(candidates[:5]))
    assert hits >= least_gain * baseline_hits
