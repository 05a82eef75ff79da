"""Column expressions and a join helper shared by the corpus operators."""

from __future__ import annotations

import string
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_count,
    regexp_extract,
    sha2,
    struct,
    substring,
    translate,
    unhex,
    xxhash64,
)

from forecourt.operators.frames import unique_column_name
from forecourt.operators.joins import lookup_join

# ASCII whitespace: space and U+0009 to U+000D.
WHITE_SPACE = " \t\n\v\f\r"

# Captures a URL's host (group 1) and path (group 2).
URL_PATTERN = r"://([^/?#]*)([^?#]*)"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def word_count(text: Column | str) -> Column:
    """Count whitespace-separated words, returning 0 for null."""
    return regexp_count(null_to_empty(text), lit(r"\S+")).cast("long")


def url_host(url: Column | str) -> Column:
    """Extract the lowercased host (first ``://`` up to ``/``, ``?`` or ``#``); empty if absent."""
    return ascii_lower(regexp_extract(null_to_empty(url), URL_PATTERN, 1))


def url_path(url: Column | str) -> Column:
    """Extract the path (after the host, up to ``?`` or ``#``); empty if absent."""
    return regexp_extract(null_to_empty(url), URL_PATTERN, 2)


def text_digest(text: Column | str) -> Column:
    """Return the first 16 bytes of the text's SHA-256 hash, treating null as an empty string."""
    return unhex(substring(sha2(null_to_empty(text), 256), 1, 32))


def row_key(id_column: str, text_column: str, *extra_columns: Column) -> Column:
    """Build a non-null composite key that distinguishes documents with null or duplicate ids."""
    return struct(
        col(id_column).alias("id"), xxhash64(text_column).alias("text"), *extra_columns
    )


def join_results(
    df: DataFrame,
    join_key: Column,
    results: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]] | None = None,
    shared_keys: bool = False,
) -> DataFrame:
    """Left-join ``results``, which must be unique on its ``key`` column, back onto ``df``.

    ``build_columns`` derives the new columns from a row's result struct, which is null if there is
    no match. By default the result columns are added as is. Temporary names never collide with
    columns in ``df``. Set ``shared_keys`` to salt hot keys when many rows may share a join key.
    """
    key_col = unique_column_name("_key", df)
    result_col = unique_column_name("_found", df)
    value_cols = [name for name in results.columns if name != "key"]
    lookup_df = results.select(
        col("key").alias(key_col), struct(*value_cols).alias(result_col)
    )
    keyed_df = df.withColumn(key_col, join_key)
    if shared_keys:
        joined_df = lookup_join(keyed_df, lookup_df, [key_col], "left")
    else:
        joined_df = keyed_df.join(lookup_df, key_col, "left")
    new_cols = (
        build_columns(col(result_col))
        if build_columns
        else {name: col(result_col)[name] for name in value_cols}
    )
    return joined_df.withColumns(dict(new_cols)).drop(key_col, result_col)
