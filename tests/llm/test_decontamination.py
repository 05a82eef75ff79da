import random
import re
from itertools import product
from os.path import commonprefix
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forecourt.llm import queries, sql
from forecourt.llm.decontamination import (
    decontaminate,
    find_longest_matches,
    with_benchmark_matches,
)
from forecourt.llm.suffix_array import SuffixArray
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    create_documents_df,
    generate_words,
    with_clashing_columns,
)
from tests.support.plans import get_query_plan
from tests.support.rows import assert_matches_sql, create_df, to_multiset

BENCHMARK_SCHEMA = "item_id bigint, text string"
BENCHMARK_ITEM = " ".join(generate_words(14, seed=1))
PASSAGE_STRATEGY = st.lists(st.integers(0, 2), max_size=20)


def brute_force_contamination(text, items, ngram_size):
    def tokenize(text):
        return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())

    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in (
        (item_id, tokenize(item)) for item_id, item in items if tokenize(item)
    ):
        width = min(ngram_size, len(item))
        ngrams = [item[start : start + width] for start in range(len(item) - width + 1)]
        for start in range(len(words)):
            if words[start : start + width] in ngrams:
                hit_positions.update(range(start, start + width))
                matched_ids.add(str(item_id))
    return len(words), len(hit_positions), sorted(matched_ids)


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 2), max_size=40),
    st.integers(1, 8),
    st.sampled_from([3, 2**30]),
)
def test_suffix_array_is_fully_sorted(pattern, repeats, sentinel):
    symbols = [*pattern * repeats, sentinel]
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert SuffixArray(np.int32(symbols)).order.tolist() == expected


@settings(deadline=None, database=None, max_examples=300)
@given(
    PASSAGE_STRATEGY,
    PASSAGE_STRATEGY,
    PASSAGE_STRATEGY,
    st.integers(1, 4),
    st.integers(1, 5),
)
def test_maximal_matches_equal_brute_force(shared, prefix, filler, repeats, min_length):
    symbols = [*prefix, *shared * repeats, 3, *shared, 4]
    pattern = [*shared * 2, *filler, -1, *prefix, -1]
    expected = []
    for pattern_pos, text_pos in product(range(len(pattern)), range(len(symbols))):
        length = len(commonprefix([pattern[pattern_pos:], symbols[text_pos:]]))
        if length >= min_length and pattern[pattern_pos - 1] != symbols[text_pos - 1]:
            expected.append([pattern_pos, text_pos, length])
    suffix_array = SuffixArray(np.int32(symbols))
    matches = suffix_array.maximal_matches(
        np.int32(pattern), np.full(len(pattern), min_length)
    )
    assert sorted(matches.tolist()) == expected


def test_long_verbatim_match_requires_few_searches():
    item = np.random.default_rng(1).integers(0, 500, 5_000)
    suffix_array = SuffixArray(
        np.concatenate([item, [500], item, [501], item[:3_000], [502]])
    )
    with patch.object(
        suffix_array, "_first_at_least", wraps=suffix_array._first_at_least
    ) as search_spy:
        matches = suffix_array.maximal_matches(
            np.append(item, -1), np.full(len(item) + 1, 10)
        )
    assert sorted(matches.tolist()) == [
        [0, 0, 5_000],
        [0, 5_001, 5_000],
        [0, 10_002, 3_000],
    ]
    assert search_spy.call_count < 50


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 300, "block_bytes": 200}])
def test_hits_match_brute_force_regardless_of_shard_and_block_size(spark, sizes):
    rng = random.Random(3)

    def generate_text(num_words):
        return "".join(
            rng.choice("aAbcÉ") + rng.choice(" ,\n_") for _ in range(num_words)
        )

    items = [
        (item_id, generate_text(rng.randrange(3, 14))) for item_id in range(20)
    ] + [(20, "?!")]
    texts = [generate_text(rng.randrange(60)) for _ in range(150)]
    matched_df = with_benchmark_matches(
        create_documents_df(spark, enumerate(texts)),
        create_df(spark, BENCHMARK_SCHEMA, items),
        window=6,
        **sizes,
    )
    actual = {
        row.doc_id: (row.n_words, row.n_hit, row.item_ids)
        for row in matched_df.collect()
    }
    assert actual == {
        doc_id: brute_force_contamination(text, items, 6)
        for doc_id, text in enumerate(texts)
    }


def test_reports_longest_match_and_its_position(spark):
    words = BENCHMARK_ITEM.split()
    texts = [
        " ".join(words[:9]),
        " ".join(words[:10]),
        " ".join(["x", "y", *words[1:13], "z"]),
    ]
    benchmark_df = create_df(spark, BENCHMARK_SCHEMA, [(7, BENCHMARK_ITEM)])
    result_df = find_longest_matches(
        with_benchmark_matches(
            create_documents_df(spark, enumerate(texts)), benchmark_df
        )
    )
    assert [row.asDict() for row in result_df.collect()] == [
        {
            "item_id": "7",
            "n_matches": 2,
            "doc_id": 2,
            "start": 2,
            "length": 12,
            "item_start": 1,
        }
    ]


def test_matches_do_not_cross_document_boundaries(spark):
    documents_df = create_documents_df(
        spark, enumerate([BENCHMARK_ITEM[:30], BENCHMARK_ITEM[30:]])
    ).coalesce(1)
    assert (
        decontaminate(
            documents_df, create_df(spark, BENCHMARK_SCHEMA, [(1, BENCHMARK_ITEM)])
        ).count()
        == 2
    )


def test_handles_edge_case_rows_in_corpus_and_benchmark(spark):
    long_text = " ".join(generate_words(200_000, seed=2))
    clean_rows = [
        (1, None),
        (2, ""),
        (None, "fine"),
        (3, long_text),
        (4, "twice"),
        (4, "twice"),
    ]
    contaminated_rows = [
        (5, f"{long_text} {BENCHMARK_ITEM.upper()}"),
        (None, BENCHMARK_ITEM),
        (6, "It is nameless!"),
    ]
    items = [
        (1, BENCHMARK_ITEM),
        (1, BENCHMARK_ITEM),
        (2, None),
        (3, ""),
        (None, "is nameless"),
    ]
    documents_df = with_clashing_columns(
        create_documents_df(spark, clean_rows + contaminated_rows)
    )
    benchmark_df = with_clashing_columns(create_df(spark, BENCHMARK_SCHEMA, items))

    clean_df = decontaminate(documents_df, benchmark_df)
    assert clean_df.columns == documents_df.columns
    assert to_multiset(clean_df.select("doc_id", "text")) == to_multiset(clean_rows)
    matched_rows = (
        with_benchmark_matches(documents_df, benchmark_df).filter("n_hit > 0").collect()
    )
    assert_conflicting_columns_preserved(matched_rows)
    assert {row.doc_id: row.item_ids for row in matched_rows} == {
        5: ["1"],
        None: ["1"],
        6: [],
    }


@pytest.mark.usefixtures("either_plans")
def test_multi_block_benchmark_does_not_materialize_corpus_text(spark):
    items = [" ".join(generate_words(12, seed)) for seed in range(3)]
    rows = [(1, None), (2, ""), (3, " x ".join(items)), (3, items[1]), (4, items[2])]
    documents_df = with_clashing_columns(
        create_documents_df(spark, rows + [(None, items[0])] * 30)
    )
    benchmark_df = create_df(spark, BENCHMARK_SCHEMA, list(enumerate(items)))
    matched = with_benchmark_matches(documents_df, benchmark_df, block_bytes=1)
    assert all(
        "text" not in spark.read.parquet(file).columns for file in matched.inputFiles()
    )

    matched = matched.collect()
    assert_conflicting_columns_preserved(matched)
    expected = [(1, 0, ""), (2, 0, ""), (3, 36, "012"), (3, 12, "1"), (4, 12, "2")]
    actual = ((row.doc_id, row.n_hit, "".join(row.item_ids)) for row in matched)
    assert to_multiset(actual) == to_multiset(expected + [(None, 12, "0")] * 30)


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        decontaminate(
            create_documents_df(spark, []),
            create_df(spark, BENCHMARK_SCHEMA, [(1, BENCHMARK_ITEM)]),
        ).count()
        == 0
    )
    assert (
        decontaminate(
            create_documents_df(spark, [(1, BENCHMARK_ITEM)]),
            create_df(spark, BENCHMARK_SCHEMA, []),
        ).count()
        == 1
    )


def test_query_matches_reference_sql_without_shuffle(spark, medium_export):
    result_df = queries.benchmark_contamination(spark, medium_export)
    assert "Exchange" not in get_query_plan(result_df)
    assert_matches_sql(result_df, medium_export, sql.BENCHMARK_CONTAMINATION)
