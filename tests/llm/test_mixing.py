import random
from collections import Counter, defaultdict

import pytest

from forecourt.llm import queries
from forecourt.llm.mixing import mix, assign_cyclic_weights, with_copy_counts
from forecourt.session import setting
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    assert_no_python_udfs,
    create_documents_df,
    with_clashing_columns,
)
from tests.support.rows import to_multiset


def corpus(spark, **documents_per_source):
    sources = [
        source for source, count in documents_per_source.items() for _ in range(count)
    ]
    return create_documents_df(
        spark, [(n, "word " * 10, source) for n, source in enumerate(sources)]
    )


def test_excess_budget_of_capped_sources_is_redistributed(spark):
    # Of 1500 words, a is capped at 200. Then b would get 867 but is capped at 600, leaving c 700.
    copy_counts_df = with_copy_counts(
        corpus(spark, a=10, b=30, c=60), {"a": 5, "b": 2, "c": 1}, 1.5, 2
    )
    assert_no_python_udfs(copy_counts_df)
    rows = copy_counts_df.collect()
    assert {row.source: row.target for row in rows} == pytest.approx(
        {"a": 200, "b": 600, "c": 700}
    )
    copies = Counter((row.source, row.copies) for row in rows)
    assert copies == {("a", 2): 10, ("b", 2): 30, ("c", 2): 10, ("c", 1): 50}


def test_mix_depends_on_seed_but_not_on_partitioning_or_query_plan(spark):
    rng = random.Random(1)
    rows = [(n, "w " * rng.choice([3, 3, 50]), rng.choice("aaab")) for n in range(600)]

    def run_mix(rows, seed):
        return to_multiset(
            mix(create_documents_df(spark, rows), {"a": 1, "b": 1}, 0.6, seed=seed)
        )

    baseline = run_mix(rows, seed=0)
    with (
        setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"),
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
    ):
        assert run_mix(rows[::-1], seed=0) == baseline
    assert run_mix(rows, seed=1) != baseline


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    df = create_documents_df(
        spark, [(1, "", source) for source in ("b", None, "Z", "é", "a", "b")]
    )
    weights = dict(assign_cyclic_weights(df, (5, 2, 1)).collect())
    assert weights == {"Z": 5, "a": 2, "b": 1, "é": 5, None: 2}


def test_mix_handles_edge_case_rows(spark):
    included = [
        (1, None, "a"),
        (2, " \t", "a"),
        (None, "x y", None),
        (3, "w " * 300_000, "a"),
    ]
    included += [(4, "same", "a"), (4, "same", "a"), (4, "other text", "a")]
    excluded = [(5, "no weight", "b"), (6, "", "wordless"), (7, "negative", "c")]
    df = with_clashing_columns(create_documents_df(spark, included + excluded))
    mixed = mix(df, {"a": 1, None: 1, "wordless": 1, "c": -1}, budget=9, max_repeats=3)
    assert mixed.columns == df.columns
    mixed = mixed.collect()
    assert_conflicting_columns_preserved(mixed)
    assert to_multiset(row[:3] for row in mixed) == to_multiset(included * 3)


def test_empty_input_returns_empty_mix(spark):
    empty_df = create_documents_df(spark, [])
    assert mix(empty_df, assign_cyclic_weights(empty_df, (1,))).count() == 0


def test_each_source_is_within_one_document_of_its_target(spark, medium_export):
    rows_by_source = defaultdict(list)
    for row in queries.source_mix(spark, medium_export).collect():
        rows_by_source[row.source].append(row)
    total_size = sum(rows[0].source_size for rows in rows_by_source.values())
    assert sum(rows[0].target for rows in rows_by_source.values()) == pytest.approx(
        1.5 * total_size
    )
    for rows in rows_by_source.values():
        assert rows[0].source_size == sum(row.size for row in rows)
        assert all(row.taken <= 2 * row.size for row in rows)
        assert abs(sum(row.taken for row in rows) - rows[0].target) < max(
            row.size for row in rows
        )
