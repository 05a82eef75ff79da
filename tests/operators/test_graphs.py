import random
from collections import Counter, defaultdict
from unittest.mock import Mock

import pytest

from forecourt.operators.components import connected_components
from forecourt.operators.pagerank import pagerank
from forecourt.session import setting
from forecourt.sources.scratch import checkpointed
from tests.support.brute_force import groups_of, page_ranks
from tests.support.plans import get_query_plan
from tests.support.rows import create_df


@pytest.mark.usefixtures("either_plans")
def test_connected_components_match_brute_force_on_chain_star_and_random_edges(spark):
    rng = random.Random(1)
    chain = [(node, node + 1) for node in range(-200, 0)]
    star = [(1000, node) for node in range(1001, 1200)] * 2
    random_edges = [tuple(rng.sample(range(2000, 2300), 2)) for _ in range(150)]
    edges = chain + star + random_edges

    nodes_by_component = defaultdict(list)
    edges_df = create_df(
        spark, "a bigint, b bigint", [*edges, (5000, 5000), (5001, None)]
    )
    for node, component in connected_components(edges_df).collect():
        nodes_by_component[component].append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, groups_of(edges))
    )


@pytest.mark.usefixtures("either_plans")
def test_pagerank_matches_power_iteration(spark):
    rng, nodes = random.Random(2), range(40)
    edges = [
        (rng.choice([0, rng.randrange(30)]), rng.randrange(38)) for _ in range(150)
    ]
    out_degrees = Counter(source for source, _ in edges)
    weighted_edges = [
        (*edge, count / out_degrees[edge[0]]) for edge, count in Counter(edges).items()
    ]
    scores_df = pagerank(
        spark.range(len(nodes)).toDF("node"),
        create_df(spark, "source bigint, target bigint, share double", weighted_edges),
        iterations=7,
        damping=0.85,
    )
    assert dict(scores_df.collect()) == pytest.approx(
        page_ranks(nodes, edges, 7, 0.85), rel=1e-12
    )


@pytest.mark.parametrize(("iterations", "broadcasts"), [(2, 2), (8, 0)])
def test_pagerank_broadcasts_only_if_scores_of_all_iterations_fit_threshold(
    spark, monkeypatch, iterations, broadcasts
):
    checkpoint_spy = Mock(wraps=checkpointed)
    monkeypatch.setattr("forecourt.operators.pagerank.checkpointed", checkpoint_spy)
    nodes_df = spark.range(1000).toDF("node")
    ring_df = nodes_df.selectExpr(
        "node AS source", "(node + 1) % 1000 AS target", "1D AS share"
    )
    # One iteration's scores take about a quarter of this broadcast threshold.
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "50k"):
        scores_df = pagerank(nodes_df, ring_df, iterations, damping=0.85)
    plans = [get_query_plan(call.args[0]) for call in checkpoint_spy.call_args_list]
    assert len(plans) == iterations
    assert sum("BroadcastExchange" in plan for plan in plans) == broadcasts
    assert dict(scores_df.collect()) == pytest.approx(
        dict.fromkeys(range(1000), 0.001), rel=1e-12
    )
