import pytest

from forecourt.llm import queries, sql
from forecourt.llm.batches import text_udf
from forecourt.llm.columns import url_host
from forecourt.llm.lines import find_boilerplate_lines, remove_boilerplate
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    assert_no_python_udfs,
    create_documents_df,
    with_clashing_columns,
)
from tests.support.rows import assert_matches_sql, to_multiset


@pytest.mark.usefixtures("either_plans")
def test_site_counts_within_sketch_error_of_threshold_are_exact(spark):
    site_counts = [10, 2998, 2999, 3000, 3001, 6000]
    rows = [
        (
            site,
            "\n".join(f"line {n}" for n in site_counts if site < n),
            f"http://{site}.test/{page}",
        )
        for site in range(6000)
        for page in range(2)
    ]
    actual = find_boilerplate_lines(
        create_documents_df(spark, rows), 3000, site=url_host("source")
    ).collect()
    assert sorted(row.sites for row in actual if row.is_exact) == [3000, 3001]
    assert [row.sites for row in actual if not row.is_exact] == [
        pytest.approx(6000, rel=0.05)
    ]


@pytest.mark.usefixtures("either_plans")
def test_removes_only_boilerplate_lines_from_edge_case_rows(spark):
    unique_lines = [f"own {n}" for n in range(50_000)]
    cases = [
        ((1, "Share\nmine\n\n \nlocal", "a"), "mine\n\n \nlocal", 5, 1),
        *[((2, "local\nlocal", "a"), "local\nlocal", 2, 0)] * 3,
        ((2, "\n \n\tShare \r\nshare\nlocal", "b"), "\n \nshare\nlocal", 5, 1),
        *[((None, "Share", None), "", 1, 1)] * 2,
        *[((3, None, source), None, 0, 0) for source in "abc"],
        ((4, "", "c"), "", 1, 0),
        (
            (5, "\nShare\n".join(unique_lines), "a"),
            "\n".join(unique_lines),
            99_999,
            49_999,
        ),
    ]
    documents_df = with_clashing_columns(
        create_documents_df(spark, [case[0] for case in cases])
    )
    cleaned_rows = remove_boilerplate(documents_df, min_sites=3).collect()
    assert_conflicting_columns_preserved(cleaned_rows)
    actual = [(row.text, row.n_lines, row.n_removed) for row in cleaned_rows]
    assert to_multiset(actual) == to_multiset(case[1:] for case in cases)


def test_python_udf_filter_chains_without_materialization(spark):
    cleaned_df = remove_boilerplate(
        create_documents_df(spark, [(1, "all\none", "a"), (2, "all", "b")]), 2
    )
    filtered_df = cleaned_df.filter(
        text_udf(lambda texts: texts, "string")("text") != ""
    )
    assert filtered_df.select("text").collect() == [("one",)]


def test_empty_input_returns_no_rows(spark):
    assert remove_boilerplate(create_documents_df(spark, [])).count() == 0


def test_query_matches_reference_sql(spark, medium_export):
    result_df = queries.documents_without_boilerplate(spark, medium_export)
    assert_no_python_udfs(result_df)
    assert_matches_sql(result_df, medium_export, sql.DOCUMENTS_WITHOUT_BOILERPLATE)
