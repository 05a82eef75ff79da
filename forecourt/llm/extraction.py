"""Extract the main text of web pages by consensus among the pages of each host.

On a single page, a long comment thread can outscore a short article. Pages on the same host share
templates, however, so each page votes for the path of its best-scoring container, with numbers and
hashes stripped from class names. All pages are then parsed again and their text is extracted from
their host's top-ranked paths.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_repeat,
    coalesce,
    col,
    collect_list,
    get,
    size,
    sort_array,
    struct,
    when,
    zip_with,
)

from forecourt.llm.batches import text_udf
from forecourt.llm.columns import null_to_empty, url_host, join_results
from forecourt.llm.markup import ROOT, Page
from forecourt.operators.frames import unique_column_name
from forecourt.operators.skew import with_group_aggregates
from forecourt.sources.scratch import steps, written

MIN_VOTES = 3

# A host may have several templates. The minimum vote share also caps how many paths can qualify.
MIN_SHARE = 0.2

BLOCK = pa.struct([("path", pa.string()), ("text", pa.string())])
PARSED_PAGE = pa.struct(
    {
        "best_path": pa.string(),
        "containers": pa.list_(pa.string()),
        "blocks": pa.list_(BLOCK),
    }
)
PARSED_PAGE_TYPE = (
    "struct<best_path: string, containers: array<string>, "
    "blocks: array<struct<path: string, text: string>>>"
)


def with_main_text(
    pages: DataFrame,
    paths: DataFrame | None = None,
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Add each page's article ``text`` and the ``content_path`` it was extracted from.

    Each page uses its host's highest-ranked path from :func:`rank_content_paths` under which it has
    text, falling back to its own best container. ``paths`` may come from an earlier crawl.
    Character references are decoded, whitespace within a block is collapsed to a single space, and
    blocks are joined with newlines.

    All rows, including duplicates, are preserved and parsed in full. Null HTML and boilerplate-only
    pages produce empty text. A page whose URL is null or has no host uses its own best container.
    """
    paths = (
        rank_content_paths(pages, url_column, html_column) if paths is None else paths
    )
    parsed_column = unique_column_name("_reading", pages)
    blocks = col(parsed_column)["blocks"]
    content_path = col("content_path")

    def get_text_under_path(block: Column, path: Column) -> Column:
        return when(block["path"].startswith(path), block["text"])

    def select_content_path(host: Column) -> dict[str, Column]:
        consensus_path = get(
            array_intersect(host["paths"], col(parsed_column)["containers"]), 0
        )
        return {
            "content_path": coalesce(consensus_path, col(parsed_column)["best_path"])
        }

    parsed = pages.withColumn(
        parsed_column, text_udf(_parse_pages, PARSED_PAGE_TYPE)(html_column)
    )
    host_paths = paths.select(col("host").alias("key"), "paths")
    joined = join_results(
        parsed, url_host(url_column), host_paths, select_content_path, shared_keys=True
    )
    article = zip_with(
        blocks, array_repeat(content_path, size(blocks)), get_text_under_path
    )
    return joined.withColumn("text", null_to_empty(array_join(article, "\n"))).drop(
        parsed_column
    )


def rank_content_paths(
    pages: DataFrame,
    url_column: str = "url",
    html_column: str = "html",
    min_votes: int = MIN_VOTES,
    min_share: float = MIN_SHARE,
) -> DataFrame:
    """Return the qualifying content ``paths`` per ``host``, by descending vote count, then by name.

    Hosts with no qualifying path are omitted. Votes are pre-aggregated within each task, so large
    hosts do not cause skew. The root path is excluded because every page has text under it.
    """
    if not 0 < min_share <= 1:
        raise ValueError("the least share of the votes lies above 0 and at most at 1")
    page_votes = pages.select(
        url_host(url_column).alias("host"),
        text_udf(_extract_best_paths, "string")(html_column).alias("path"),
    )
    votes, path = col("count"), col("path")
    with steps(pages.sparkSession) as store:
        vote_counts = store(
            page_votes.filter(col("host") != "").groupBy("host", "path").count()
        )
        with_totals = with_group_aggregates(
            vote_counts.dropna(), "host", voters=F.sum(votes)
        )
        qualifies = (
            (votes >= min_votes) & (votes >= min_share * col("voters")) & (path != ROOT)
        )
        ranked = sort_array(collect_list(struct(-votes, path)))["path"]
        return written(
            with_totals.filter(qualifies).groupBy("host").agg(ranked.alias("paths"))
        )


def _extract_best_paths(htmls: pa.Array) -> pa.Array:
    return pa.array([Page(html).best_path for html in htmls.to_pylist()], pa.string())


def _parse_pages(htmls: pa.Array) -> pa.Array:
    pages = map(Page, htmls.to_pylist())
    return pa.array(
        [(page.best_path, _get_container_paths(page), page.blocks) for page in pages],
        PARSED_PAGE,
    )


def _get_container_paths(page: Page) -> list[str]:
    """Return the sorted paths of all containers that hold text, including their ancestors."""
    paths = {path for path, _ in page.blocks}
    return sorted(
        {
            path[: end + 1]
            for path in paths
            for end, char in enumerate(path)
            if char == "/"
        }
    )
