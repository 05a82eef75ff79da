"""URL filtering with host and path allowlists and blocklists.

Direct suffix and prefix matching would require a cross join of URLs and rules. Instead, each URL
is expanded into a few candidate keys (host suffix plus path prefix), which are equi-joined to the
rules on the first four bytes of their SHA-256. Matches are then verified against the full digest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    call_function,
    coalesce,
    col,
    concat,
    conv,
    explode,
    left,
    length,
    lit,
    sha2,
    size,
    split,
    struct,
    substring,
    unhex,
    zip_with,
)

from forecourt.llm.columns import (
    ascii_lower,
    null_to_empty,
    url_host,
    url_path,
    join_results,
)
from forecourt.operators.frames import unique_column_name
from forecourt.operators.joins import lookup_join
from forecourt.sources.scratch import steps, written

ALLOW, BLOCK = "allow", "block"
PREFIX_BYTES = 4


def with_verdicts(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    url_column: str = "url",
    prefix_bytes: int = PREFIX_BYTES,
) -> DataFrame:
    """Add the URL's ``host`` and ``path``, best matching ``rule`` and ``verdict`` to ``pages``.

    ``rules`` has the columns ``host``, ``path`` and ``verdict``. A rule matches its host and all
    subdomains when its path is a prefix of the URL's path. The longest matching rule takes
    precedence, with ties broken by longer host, then block over allow. If no rule matches,
    ``rule`` is null and the verdict is ``default``.

    A URL that is null or lacks ``://`` has an empty host and path and matches no rule. All page
    rows are preserved, including duplicates. A rule with a null path applies to the whole host.
    Rules with no host, an unknown verdict or a non-empty path without a leading slash are ignored.
    """

    def build_output_columns(best_match: Column) -> dict[str, Column]:
        return {
            "host": url_host(url_column),
            "path": url_path(url_column),
            "rule": best_match["rule"],
            "verdict": coalesce(best_match["verdict"], lit(default)),
        }

    best_matches = _find_best_matching_rules(pages, rules, url_column, prefix_bytes)
    return join_results(
        pages,
        _address(url_column),
        best_matches,
        build_output_columns,
        shared_keys=True,
    )


def filter_allowed(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, url_column: str = "url"
) -> DataFrame:
    """Return the rows of ``pages`` that :func:`with_verdicts` allows, without adding columns."""
    verdict_column = unique_column_name("_verdict", pages)
    best_matches = _find_best_matching_rules(pages, rules, url_column, PREFIX_BYTES)
    joined = join_results(
        pages,
        _address(url_column),
        best_matches,
        lambda rule: {verdict_column: rule["verdict"]},
        shared_keys=True,
    )
    return joined.filter(coalesce(verdict_column, lit(default)) == ALLOW).drop(
        verdict_column
    )


def _address(url_column: str) -> Column:
    return struct(
        url_host(url_column).alias("host"), url_path(url_column).alias("path")
    )


def _find_best_matching_rules(
    pages: DataFrame, rules: DataFrame, url_column: str, prefix_bytes: int
) -> DataFrame:
    """Return the best ``rule`` and its ``verdict`` for each matched (host, path) ``key``."""
    if not 1 <= prefix_bytes <= 7:
        raise ValueError("a hash prefix has one to seven bytes")

    def hash_prefix(column: str) -> Column:
        hex_digits = substring(sha2(column, 256), 1, 2 * prefix_bytes)
        return conv(hex_digits, 16, 10).cast("long").alias("prefix")

    def digest(column: str) -> Column:
        return unhex(sha2(column, 256))

    with steps(pages.sparkSession) as store:
        hashed_rules = store(
            _clean_rules(rules).select(
                "*", hash_prefix("rule"), digest("rule").alias("digest")
            )
        )
        candidates = (
            pages.select(_address(url_column).alias("key"))
            .withColumn(
                "expression", explode(_candidate_rule_keys(col("key"), hashed_rules))
            )
            .select("*", hash_prefix("expression"))
        )
        prefix_matches = lookup_join(
            candidates, hashed_rules.drop("labels"), ["prefix"]
        )
        precedence = struct(length("rule"), -col("path_length"), "verdict", "rule")
        best_matches = (
            prefix_matches.filter(digest("expression") == col("digest"))
            .groupBy("key")
            .agg(F.max(precedence).alias("best"))
        )
        return written(best_matches.select("key", "best.rule", "best.verdict"))


def _clean_rules(rules: DataFrame) -> DataFrame:
    """Return the valid rules, deduplicated, with their host label count and path length."""
    host = ascii_lower("host")
    path = null_to_empty("path")
    is_valid = host.rlike("^[^/]+$") & ((path == "") | path.startswith("/"))
    return (
        rules.filter(is_valid & col("verdict").isin(ALLOW, BLOCK))
        .select(
            concat(host, path).alias("rule"),
            "verdict",
            size(split(host, r"\.")).alias("labels"),
            length(path).alias("path_length"),
        )
        .distinct()
    )


def _candidate_rule_keys(address: Column, rules: DataFrame) -> Column:
    """Build an array of candidate keys (host suffix plus path prefix) for an address.

    The address is truncated to each distinct (host label count, path length) pair in ``rules``.
    The longest rule bounds the number of pairs, so even a very long URL has few candidates.
    """
    rule_sizes = rules.select("labels", "path_length").distinct().collect()
    label_counts, path_lengths = (
        lit([row[i] for row in rule_sizes]).cast("array<int>") for i in (0, 1)
    )
    host, path = address["host"], address["path"]

    def build_key(label_count: Column, path_length: Column) -> Column:
        host_suffix = call_function("substring_index", host, lit("."), -label_count)
        return concat(host_suffix, left(path, path_length))

    return array_distinct(zip_with(label_counts, path_lengths, build_key))
