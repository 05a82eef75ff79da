from collections import Counter
from itertools import pairwise

import pytest

from forecourt.learning.queries import model_switch_rank
from tests.support.brute_force import page_ranks
from tests.support.rows import run_sql

PURCHASE_SEQUENCES_SQL = """
SELECT list(model_id ORDER BY id) FROM src_transactions
WHERE transaction_type = 'purchase' AND customer_id IS NOT NULL AND model_id IS NOT NULL
GROUP BY customer_id
"""


def test_switch_rank_matches_power_iteration(spark, export):
    histories = [
        model_ids for (model_ids,) in run_sql(export, PURCHASE_SEQUENCES_SQL).fetchall()
    ]
    model_ids = set().union(*histories)
    edges = [
        (src, dst)
        for history in histories
        for src, dst in pairwise(history)
        if src != dst
    ]
    out_degree = Counter(src for src, _ in edges)
    in_degree = Counter(dst for _, dst in edges)
    scores = (
        page_ranks(model_ids, edges, iterations=20, damping=0.85) if model_ids else {}
    )

    assert sorted(map(tuple, model_switch_rank(spark, export).collect())) == [
        (
            model_id,
            pytest.approx(scores[model_id], rel=1e-10),
            in_degree[model_id],
            out_degree[model_id],
        )
        for model_id in sorted(model_ids)
    ]
