from collections import Counter

import pytest
import xxhash

from forecourt.llm import queries
from forecourt.llm.sharding import DEFAULT_SLOTS, assign_slots, with_shard, write_shards
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    assert_no_python_udfs,
    create_documents_df,
    with_clashing_columns,
)
from tests.support.plans import get_query_plan
from tests.support.rows import to_multiset


@pytest.mark.parametrize("shards", [1, 7, 64, 655])
def test_slot_counts_per_shard_differ_by_at_most_one(shards):
    counts = Counter(assign_slots(shards))
    assert sorted(counts) == list(range(shards))
    assert max(counts.values()) - min(counts.values()) <= 1


@pytest.mark.parametrize("changed", [range(65), [*range(63, 20, -1), *range(20)]])
def test_adding_or_removing_a_shard_reassigns_few_slots(changed):
    num_reassigned = sum(
        old != new for old, new in zip(assign_slots(64), assign_slots(changed))
    )
    assert num_reassigned / DEFAULT_SLOTS < 1.5 / 64


@pytest.mark.parametrize(("shards", "slots"), [(0, 7), (8, 7), (2, 9), (2, 2**31 - 1)])
def test_rejects_invalid_shard_or_slot_counts(shards, slots):
    with pytest.raises(ValueError, match="prime"):
        assign_slots(shards, slots)


@pytest.mark.usefixtures("large_plans")
def test_documents_are_sharded_by_hash_slot_without_shuffle(spark, sample_export):
    sharded_df = queries.sharded_documents(spark, sample_export)
    shard_by_slot = assign_slots(queries.NUM_SHARDS)
    assert_no_python_udfs(sharded_df)
    assert "hashpartitioning" not in get_query_plan(sharded_df)
    assert (
        sharded_df.count() == queries.table(spark, sample_export, "documents").count()
    )
    for doc_id, shard in sharded_df.select("doc_id", "shard").collect():
        id_hash = int.from_bytes(
            xxhash.xxh64_digest(b"%d" % doc_id, seed=42), "big", signed=True
        )
        assert shard == shard_by_slot[id_hash % DEFAULT_SLOTS]


def test_edge_case_rows_are_sharded_and_round_trip_through_parquet(spark, tmp_path):
    rows = [
        (None, "a"),
        (None, None, None),
        (1, ""),
        (1, ""),
        (1, "x" * 10**6),
        (2, "b"),
    ]
    df = with_clashing_columns(create_documents_df(spark, rows))
    sharded_df = with_shard(with_shard(df, [9]), 5, slots=503)
    assert sharded_df.columns == [*df.columns, "shard"]
    assert_conflicting_columns_preserved(sharded_df.collect())
    assert sharded_df.select("doc_id", "shard").distinct().count() == 3

    write_shards(sharded_df, str(tmp_path / "shards"))
    assert to_multiset(spark.read.parquet(str(tmp_path / "shards"))) == to_multiset(
        sharded_df
    )
    assert sharded_df.count() == len(rows)


def test_empty_input_returns_no_rows(spark):
    assert with_shard(create_documents_df(spark, []), 3).count() == 0
