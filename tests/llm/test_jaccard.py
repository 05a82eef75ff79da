import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forecourt.llm import partition_index, queries
from forecourt.llm.jaccard import (
    drop_near_duplicates,
    find_similar_pairs,
    with_components,
    with_link_counts,
)
from forecourt.llm.segments import JaccardSimilarity
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    create_documents_df,
    generate_words,
    with_clashing_columns,
)
from tests.support.brute_force import groups_of
from tests.support.rows import to_multiset


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[n : n + width])
        for n in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_links(texts, width, threshold):
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    min_similarity = Fraction(str(threshold))
    links = {}
    for (left_id, left), (right_id, right) in combinations(
        sorted(shingle_sets.items()), 2
    ):
        if left and 0.3 < len(right) / len(left) < 3:
            intersection_size = len(left & right)
            union_size = len(left) + len(right) - intersection_size
            if (
                intersection_size * min_similarity.denominator
                >= union_size * min_similarity.numerator
            ):
                links[left_id, right_id] = intersection_size / union_size
    return links


def brute_force_components(texts, width, threshold):
    components = groups_of(list(brute_force_links(texts, width, threshold)))
    component_ids = {
        doc_id: min(component) for component in components for doc_id in component
    }
    return [
        (n, len(shingles(text, width)), component_ids.get(n, n))
        for n, text in texts.items()
    ]


def generate_near_duplicates():
    """Generate near-duplicate clusters of varying text length with similarity near the threshold.

    Includes clusters with and without their original text, and chains of cumulative edits.
    """
    rng, texts = random.Random(7), []
    for seed, (length, num_variants) in enumerate(
        [(2, 4), (9, 12), (22, 30), (60, 150), (400, 25)] * 2
    ):
        words = generate_words(length, seed)
        texts += [words] * (seed % 3)
        for _ in range(num_variants):
            edited = list(words)
            for _ in range(rng.randint(1, 2 + length // 40)):
                position = rng.randrange(len(edited) + 1)
                edited[position : position + rng.randrange(2)] = rng.choice(
                    [[], ["the"], ["of"]]
                )
            texts.append(edited)
            words = edited if seed == 7 else words
    texts += [
        generate_words(40, seed=50) + generate_words(length, length)
        for length in range(30)
    ]
    rng.shuffle(texts)
    return dict(enumerate(map(" ".join, texts)))


@settings(deadline=None, database=None)
@given(
    st.integers(1, 300), st.floats(0, 1), st.sampled_from(["1/2", "4/5", "9/10", "1"])
)
def test_pairs_at_threshold_pass_prefilter_and_remain_candidates_despite_skipped_steps(
    num_shared, split_ratio, threshold
):
    similarity = JaccardSimilarity(1, Fraction(threshold))
    num_different = int(num_shared / similarity.threshold) - num_shared
    words = [f"{num_shared}-{n}" for n in range(num_shared + num_different)]
    split_index = int(split_ratio * num_different)
    texts = pa.array(
        [" ".join(words[: num_shared + split_index]), " ".join(words[split_index:])]
    )
    profiles = similarity.profiles(texts).to_pylist()
    entries = similarity.entries(texts).to_pylist()

    for probe, indexed in ((0, 1), (1, 0)):
        keys = {
            key
            for prefilter in profiles[indexed]["screens"]
            for key in prefilter["keys"]
        }
        assert any(
            len(keys & set(s["keys"])) >= s["doubt"] for s in profiles[probe]["screens"]
        )
        index_entries = {
            (e["key"], e["is_deletion"])
            for band in entries[indexed]
            for e in band["entries"]
        }
        assert any(
            count_candidate_join_steps(band, index_entries) > band["spare_steps"]
            for band in entries[probe]
        )


def count_candidate_join_steps(band, index_entries):
    steps = defaultdict(int)
    for entry in band["entries"]:
        if not entry["is_deletion"] and (entry["key"], False) in index_entries:
            steps[entry["segment"]] = 2
        elif (entry["key"], not entry["is_deletion"]) in index_entries:
            steps[entry["segment"]] = 1
    return sum(steps.values())


def test_finds_all_similar_pairs_across_tiles_of_long_posting_lists(spark, monkeypatch):
    monkeypatch.setattr(partition_index, "TILE", 16)
    texts = generate_near_duplicates()
    canonical_ids = {text: doc_id for doc_id, text in reversed(texts.items())}
    pairs_df, members_df = find_similar_pairs(
        create_documents_df(spark, texts.items()), width=3, threshold=0.8
    )
    expected = brute_force_links(
        {doc_id: text for text, doc_id in canonical_ids.items()}, 3, 0.8
    )
    assert len(expected) > 1000
    assert to_multiset(pairs_df) == to_multiset(
        (*pair, similarity) for pair, similarity in expected.items()
    )
    assert to_multiset(members_df) == to_multiset(
        (n, canonical_ids[text] if text else n) for n, text in texts.items()
    )


@pytest.mark.usefixtures("large_plans")
def test_connected_components_match_brute_force(spark):
    texts = generate_near_duplicates()
    components_df = with_components(create_documents_df(spark, texts.items())).drop(
        "text", "source"
    )
    assert to_multiset(components_df) == to_multiset(
        brute_force_components(texts, 5, 0.8)
    )


def test_link_counts_match_brute_force_with_duplicates_and_edge_case_rows(spark):
    rows = list(generate_near_duplicates().items())
    rows += [rows[0], (None, rows[1][1]), (-1, None), (-1, None), (-2, ""), (-3, " ")]
    links = brute_force_links(dict(enumerate(text for _, text in rows)), 5, 0.8)
    degrees = Counter(node for link in links for node in link)
    actual = with_link_counts(
        with_clashing_columns(create_documents_df(spark, rows))
    ).collect()
    assert_conflicting_columns_preserved(actual)
    expected = ((doc_id, degrees[index]) for index, (doc_id, _) in enumerate(rows))
    assert to_multiset((row.doc_id, row.n_links) for row in actual) == to_multiset(
        expected
    )


def test_keeps_one_row_per_cluster_with_edge_case_rows(spark):
    long_text = " ".join(generate_words(60_000, seed=1))
    words = generate_words(14, seed=2)
    unique_rows = [
        (1, None),
        (2, None),
        (3, ""),
        (4, " \n"),
        (5, "Two words"),
        (6, "two"),
        (8, long_text),
    ]
    unique_rows += [
        (None, "nameless"),
        (10, " ".join(words)),
        (12, " ".join(words[3:])),
        (5, "É"),
    ]
    # The first 12 words yield 8 of the 10 shingles, so the similarity is exactly at the threshold.
    duplicate_rows = [
        (7, "TWO\twords"),
        (9, f"{long_text} end"),
        (11, " ".join(words[:12])),
        (None, "two"),
    ]
    duplicate_rows += [(6, "two"), (1, None), (None, "nameless")]
    documents_df = with_clashing_columns(
        create_documents_df(spark, [*duplicate_rows, *unique_rows, (13, "é")])
    )
    deduplicated = drop_near_duplicates(documents_df)
    assert deduplicated.columns == documents_df.columns
    deduplicated = deduplicated.collect()
    assert_conflicting_columns_preserved(deduplicated)
    assert to_multiset(row[:2] for row in deduplicated) == to_multiset(
        [*unique_rows, (13, "é")]
    )


@pytest.mark.usefixtures("large_plans")
@pytest.mark.parametrize("repeats", [1, 300])
def test_keeps_one_row_per_cluster_regardless_of_duplicate_count(spark, repeats):
    unique_rows = [
        (doc_id, " ".join(generate_words(30, doc_id))) for doc_id in range(8)
    ] + [(None, None)]
    duplicate_rows = [
        (9, unique_rows[0][1]),
        (None, unique_rows[1][1]),
    ] * repeats + unique_rows[-2:] * (repeats - 1)
    documents_df = with_clashing_columns(
        create_documents_df(spark, duplicate_rows + unique_rows)
    )
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert to_multiset(deduplicated_df.select("doc_id", "text")) == to_multiset(
        unique_rows
    )


@pytest.mark.parametrize("operator", [with_components, with_link_counts])
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(create_documents_df(spark, [])).count() == 0


def test_query_matches_brute_force(spark, medium_export):
    documents_df = queries.table(spark, medium_export, "documents")
    expected = brute_force_components(
        dict(documents_df.select("doc_id", "text").collect()), 3, 0.9
    )
    assert to_multiset(
        queries.near_duplicate_components(spark, medium_export)
    ) == to_multiset(expected)
