"""Benchmark decontamination: find and remove training documents that overlap with test sets.

Each task splits its documents into shards and builds a word-level suffix array for each. Every
benchmark suffix is then binary-searched in every shard. The benchmark is shipped to each task, so
the search does not shuffle any text and frequent passages cannot cause skew.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    greatest,
    inline,
    lit,
    octet_length,
    size,
    sort_array,
    struct,
)

from forecourt.llm.batches import (
    SUB_BATCH_BYTES,
    TokenizedTexts,
    to_list_array,
    parent_indices,
    to_struct_array,
    text_udf,
)
from forecourt.llm.columns import text_digest, join_results
from forecourt.llm.suffix_array import SuffixArray
from forecourt.operators.frames import unique_column_name, union_by_name
from forecourt.sources.scratch import steps, written

# Words are runs of digits, letters and non-ASCII characters.
SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())

WINDOW = 10

# Maximum amount of benchmark text sent to the tasks at once.
BLOCK_BYTES = 8 << 20

MATCH_RESULT_TYPE = (
    "struct<n_words: bigint, matches: array<"
    "struct<start: bigint, length: bigint, item_id: string, item_start: bigint>>>"
)


def with_benchmark_matches(
    documents: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Annotate ``documents`` with the passages that match benchmark items word for word.

    ``benchmark`` has the columns ``item_id`` and ``text``. Options are passed to
    :func:`with_match_results`. Adds these columns:

    - ``n_words``: the document's word count.
    - ``matches``: its maximal matches, sorted, as ``start``, ``length``, ``item_id`` (a string)
      and ``item_start``. Positions are zero-based word offsets.
    - ``n_hit``: the number of words covered by at least one match.
    - ``item_ids``: the distinct ids of the matched items, sorted as strings.

    Null and empty texts on either side have no words and never match. Matching depends only on a
    document's text, whatever its length, so null ids and duplicate rows are preserved. Duplicate
    items count once. An item with a null id is matched but omitted from ``item_ids``.
    """
    result_column = unique_column_name("_findings", documents)
    matches = col(result_column)["matches"]
    columns = {
        "n_words": col(result_column)["n_words"],
        "matches": sort_array(array_distinct(matches)),
        "n_hit": _covered_word_count(sort_array(matches)),
        "item_ids": sort_array(array_distinct(array_compact(matches["item_id"]))),
    }
    return (
        with_match_results(documents, benchmark, result_column, **options)
        .withColumns(columns)
        .drop(result_column)
    )


def decontaminate(documents: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Return the rows of ``documents`` for which :func:`with_benchmark_matches` finds no match."""
    result_column = unique_column_name("_findings", documents)
    annotated = with_match_results(documents, benchmark, result_column, **options)
    return annotated.filter(size(col(result_column)["matches"]) == 0).drop(
        result_column
    )


def find_longest_matches(matched: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Return each item's longest match and its location from :func:`with_benchmark_matches` output.

    Ties are broken by the smallest document id, then by the earliest position.
    """
    fields = [id_column, "start", "length", "item_start"]
    longest = F.min(struct(-col("length"), *fields))
    return (
        matched.select(id_column, inline("matches"))
        .groupBy("item_id")
        .agg(count("*").alias("n_matches"), longest.alias("longest"))
        .select(
            "item_id",
            "n_matches",
            *(col("longest")[name].alias(name) for name in fields),
        )
    )


def with_match_results(
    documents: DataFrame,
    benchmark: DataFrame,
    name: str,
    window: int = WINDOW,
    text_column: str = "text",
    shard_bytes: int = SUB_BATCH_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add a struct column ``name`` with each document's ``n_words`` and unordered ``matches``.

    A match spans at least ``window`` words, or all of a shorter item. A benchmark larger than
    ``block_bytes`` is searched in blocks, with one pass over the documents per block. Passes after
    the first materialize only their matches, which are joined back on a digest of the text. Every
    shard is searched for the entire block, so larger shards are faster for large benchmarks.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    search_exprs = (
        text_udf(
            partial(_search_shard, *block, window), MATCH_RESULT_TYPE, shard_bytes
        )(text_column)
        for block in _iter_benchmark_blocks(benchmark, block_bytes)
    )
    annotated = documents.withColumn(name, next(search_exprs))
    if (second_expr := next(search_exprs, None)) is None:
        return annotated

    digest = text_digest(text_column)
    with steps(documents.sparkSession) as store:
        block_matches = (
            documents.select(
                digest.alias("key"), explode(result["matches"]).alias("match")
            )
            for result in chain([second_expr], search_exprs)
        )
        matches = union_by_name(store(df.distinct()) for df in block_matches)
        extra_matches = written(
            matches.groupBy("key").agg(collect_list("match").alias("matches"))
        )

    def merge_matches(extra: Column) -> dict[str, Column]:
        combined = concat(col(name)["matches"], coalesce(extra["matches"], array()))
        return {name: col(name).withField("matches", combined)}

    return join_results(
        annotated, digest, extra_matches, merge_matches, shared_keys=True
    )


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[tuple[pa.Array, TokenizedTexts]]:
    """Yield item ids and tokenized texts in blocks. Always yields at least one block."""

    def build_block(rows: list) -> tuple[pa.Array, TokenizedTexts]:
        ids, texts = (
            pa.array([row[field] for row in rows], pa.string()) for field in (0, 1)
        )
        return ids, TokenizedTexts.of(texts, SEPARATORS)

    items = benchmark.select(col("item_id").cast("string"), "text").dropna(
        subset="text"
    )
    rows, buffered_bytes = [], 0
    for row in items.withColumn("bytes", octet_length("text")).toLocalIterator():
        if rows and buffered_bytes + row.bytes > block_bytes:
            yield build_block(rows)
            rows, buffered_bytes = [], 0
        rows.append(row)
        buffered_bytes += row.bytes + 1
    yield build_block(rows)


def _search_shard(
    item_ids: pa.Array, items: TokenizedTexts, window: int, texts: pa.Array
) -> pa.Array:
    shard = TokenizedTexts.of(texts, SEPARATORS)
    symbols, text_starts = shard.spaced(1, filler=0)
    symbols[text_starts + shard.counts] = len(shard.vocabulary) + np.arange(len(texts))

    shard_token_ids = (
        pc.index_in(items.vocabulary, shard.vocabulary).fill_null(-1).to_numpy()
    )
    item_tokens, item_starts = items.spaced(1, filler=len(shard_token_ids))
    pattern = np.append(shard_token_ids, -1)[item_tokens]
    pos_to_item = parent_indices(items.counts + 1)
    min_lengths = np.minimum(items.counts, window)[pos_to_item]

    raw_matches = SuffixArray(symbols).maximal_matches(pattern, min_lengths)
    pattern_pos, shard_pos, length = raw_matches[np.argsort(raw_matches[:, 1])].T
    text_idx = np.searchsorted(text_starts, shard_pos, "right") - 1
    item_idx = pos_to_item[pattern_pos]
    matches = to_struct_array(
        start=shard_pos - text_starts[text_idx],
        length=length,
        item_id=item_ids.take(item_idx),
        item_start=pattern_pos - item_starts[item_idx],
    )
    match_counts = np.bincount(text_idx, minlength=len(texts))
    return to_struct_array(
        n_words=shard.counts, matches=to_list_array(match_counts, matches)
    )


def _covered_word_count(matches: Column) -> Column:
    """Count the words covered by at least one match. ``matches`` must be sorted by start."""

    def merge_interval(acc: Column, match: Column) -> Column:
        end = greatest(acc["end"], match["start"] + match["length"])
        words = acc["words"] + end - greatest(acc["end"], match["start"])
        return struct(words.alias("words"), end.alias("end"))

    zero = lit(0).cast("long")
    return aggregate(
        matches, struct(zero.alias("words"), zero.alias("end")), merge_interval
    )["words"]
