"""Tests for URL filtering. All URLs and rules are synthetic."""

import random

import pytest

from forecourt.llm import queries, sql
from forecourt.llm.urls import filter_allowed, with_verdicts
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    assert_no_python_udfs,
    with_clashing_columns,
)
from tests.support.rows import assert_matches_sql, create_df, to_multiset

RULE_SCHEMA = "host string, path string, verdict string"


def create_pages_df(spark, urls):
    return create_df(spark, "url string", zip(urls))


@pytest.mark.usefixtures("either_plans")
def test_verdicts_match_brute_force_despite_hash_prefix_collisions(spark):
    rng = random.Random(4)

    def generate_address(max_labels, max_path_length):
        host = ".".join(
            rng.choices(["a", "b", "ab", "test"], k=rng.randint(1, max_labels))
        )
        return host, "/" + "".join(rng.choices("xy/", k=rng.randrange(max_path_length)))

    def get_rule_and_verdict(host, path):
        matches = [
            (len(suffix + prefix), len(suffix), verdict, suffix + prefix)
            for suffix, prefix, verdict in rules
            if f".{host}".endswith(f".{suffix}") and path.startswith(prefix)
        ]
        return max(matches, default=(0, 0, "allow", None))[:1:-1]

    rules = [
        (*generate_address(3, 4), rng.choice(["allow", "block"])) for _ in range(120)
    ]
    addresses = [generate_address(5, 6) for _ in range(600)] + [("a.test", "/x")] * 300
    pages_df = create_pages_df(
        spark, [f"http://{host}{path}?q" for host, path in addresses]
    )
    verdicts_df = with_verdicts(
        pages_df, create_df(spark, RULE_SCHEMA, rules), prefix_bytes=1
    ).drop("url")
    assert to_multiset(verdicts_df) == to_multiset(
        (*address, *get_rule_and_verdict(*address)) for address in addresses
    )


def test_handles_edge_case_urls_and_rules(spark):
    long_host = "x." * 50_000 + "bad.test"
    long_path = "/" + "y/" * 50_000
    expected = [
        (None, "", "", None, "allow"),
        ("", "", "", None, "allow"),
        ("bad.test/", "", "", None, "allow"),
        ("HTTP://É.BAD.test?u=http://ok.test/", "É.bad.test", "", "bad.test", "block"),
        ("http://notbad.test/A#b", "notbad.test", "/A", None, "allow"),
        ("http://tie.test", "tie.test", "", None, "allow"),
        *[("http://tie.test/", "tie.test", "/", "tie.test/", "block")] * 2,
        (f"http://{long_host}{long_path}", long_host, long_path, "bad.test", "block"),
    ]
    rules = [
        ("Bad.test", None, "block"),
        ("tie.test", "/", "allow"),
        ("tie.test", "/", "block"),
    ]
    rules += [
        (None, "", "block"),
        ("", "", "block"),
        ("test", "/", None),
        ("te", "st", "block"),
    ]
    rules = with_clashing_columns(create_df(spark, RULE_SCHEMA, rules * 2))
    pages_df = with_clashing_columns(
        create_pages_df(spark, [row[0] for row in expected])
    )

    verdicts_df = with_verdicts(pages_df, rules)
    assert_conflicting_columns_preserved(verdicts_df.collect())
    assert to_multiset(
        verdicts_df.select("url", "host", "path", "rule", "verdict")
    ) == to_multiset(expected)
    allowed_df = filter_allowed(pages_df, rules)
    assert allowed_df.columns == pages_df.columns
    assert to_multiset(allowed_df.select("url")) == to_multiset(
        row[:1] for row in expected if row[4] == "allow"
    )


def test_empty_rules_use_default_verdict_and_empty_input_returns_no_rows(spark):
    empty_rules_df = create_df(spark, RULE_SCHEMA, [])
    assert (
        filter_allowed(
            create_pages_df(spark, ["http://a.test/"]), empty_rules_df, default="block"
        ).count()
        == 0
    )
    assert with_verdicts(create_pages_df(spark, []), empty_rules_df).count() == 0


def test_url_verdicts_query_matches_reference_sql(spark, medium_export):
    result_df = queries.url_verdicts(spark, medium_export)
    assert_no_python_udfs(result_df)
    assert_matches_sql(result_df, medium_export, sql.URL_VERDICTS)
