"""Mix sources to target weights using systematic sampling (Madow, 1949).

All documents in a source have the same expected copy count. These counts are accumulated per source
from a random offset, and a document is emitted once for each integer boundary that the cumulative
sum crosses at that document. Sorting documents by size keeps the difference between a source's
sampled word count and its target below the size of its largest document.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrays_zip,
    asc_nulls_last,
    call_function,
    col,
    count_if,
    explode,
    expr,
    inline,
    least,
    lit,
    pmod,
    struct,
    try_divide,
    when,
    xxhash64,
)

from forecourt.functions.measures import null_to_zero
from forecourt.llm.columns import row_key, join_results, word_count
from forecourt.operators.frames import unique_column_name
from forecourt.operators.joins import lookup_join
from forecourt.operators.sequences import Sequences, position, running_sum
from forecourt.sources.scratch import steps, written

# Fixed-point scale for expected copy counts, so that sums are exact regardless of partitioning.
WEIGHT_SCALE = 10**12

Weights = DataFrame | Mapping[str, float]


def mix(
    documents: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_repeats: int = 4,
    seed: int = 0,
) -> DataFrame:
    """Emit each row of ``documents`` the number of times given by :func:`with_copy_counts`."""
    copies_column = unique_column_name("_copies", documents)
    plan = _build_sampling_plan(documents, weights, budget, max_repeats, seed)
    joined = join_results(
        documents, _document_key(), plan, lambda row: {copies_column: row["copies"]}
    )
    return joined.withColumn(
        copies_column, explode(array_repeat(lit(0), col(copies_column)))
    ).drop(copies_column)


def with_copy_counts(
    documents: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_repeats: int = 4,
    seed: int = 0,
) -> DataFrame:
    """Add each row's sampled copy count to ``documents`` (``doc_id``, ``source``, ``text``).

    ``budget`` times the total word count is allocated to sources by ``weights``, a mapping or a
    table of ``source`` and ``weight``. No document is sampled more than ``max_repeats`` times; any
    shortfall is redistributed to the other sources. Adds ``size`` in words, ``source_size``, the
    source's ``target`` and ``copies``. The result is deterministic for a given input and ``seed``.

    A null text has size 0, and null is a valid source and id. A source without words or without a
    positive weight is not sampled; duplicate weight entries are summed. Rows with the same id,
    source and text all count toward the totals and receive the same copy count.
    """
    plan = _build_sampling_plan(documents, weights, budget, max_repeats, seed)
    return join_results(documents, _document_key(), plan)


def assign_cyclic_weights(documents: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign weights by cycling through ``pattern``, with sources sorted by name, nulls last."""
    source_names = documents.select("source").distinct()
    sources = Sequences.by_range(source_names, [asc_nulls_last("source")])
    weight = lit([float(weight) for weight in pattern])[
        (col("place") - 1) % len(pattern)
    ]
    return sources.with_columns(place=position()).rows.select(
        "source", weight.alias("weight")
    )


def _document_key() -> Column:
    return row_key("doc_id", "text", col("source").alias("source"))


def _build_sampling_plan(
    documents: DataFrame, weights: Weights, budget: float, max_repeats: int, seed: int
) -> DataFrame:
    if budget < 0 or max_repeats < 1:
        raise ValueError(
            "the budget must not be negative, and a document may be taken once"
        )
    key = _document_key().alias("key")
    source_key = _source_join_key(col("key.source"))
    with steps(documents.sparkSession) as store:
        sizes = documents.groupBy(key, word_count("text").alias("size"))
        sizes = store(sizes.count()).select(
            "*", source_key, expr("size * count AS words")
        )
        totals = sizes.groupBy("group").agg(F.sum("words").alias("source_size"))
        weighted = totals.join(_build_weight_table(documents, weights), "group", "left")
        sources = _with_targets(
            store(weighted.fillna(0.0, "weight")), budget, max_repeats
        )

        sampling_rate = null_to_zero(try_divide("target", "source_size"))
        expected_copies = lookup_join(sizes, sources, ["group"]).withColumn(
            "expected", F.round(sampling_rate * WEIGHT_SCALE).cast("decimal(18, 0)")
        )
        sort_keys = [col("words"), xxhash64(lit(seed), "key"), col("key")]
        ordered = Sequences.by_range(expected_copies, sort_keys, ["group"], store)
        cumulative = ordered.with_columns(so_far=running_sum(col("expected"))).rows

        offset = pmod(xxhash64(lit(seed), "group"), lit(WEIGHT_SCALE))
        remainder = (col("so_far") - col("expected") + offset) % WEIGHT_SCALE
        crossings = call_function("div", remainder + col("expected"), lit(WEIGHT_SCALE))
        copies = crossings.cast("int").alias("copies")
        return written(
            cumulative.select("key", "size", "source_size", "target", copies)
        )


def _source_join_key(source: Column) -> Column:
    """Wrap ``source`` in a struct to make a null-safe join key."""
    return struct(source.cast("string").alias("source")).alias("group")


def _build_weight_table(documents: DataFrame, weights: Weights) -> DataFrame:
    if not isinstance(weights, DataFrame):
        source_names = lit(list(weights)).cast("array<string>")
        values = lit([float(weight) for weight in weights.values()]).cast(
            "array<double>"
        )
        entries = documents.sparkSession.range(1).select(
            inline(arrays_zip(source_names, values))
        )
        weights = entries.toDF("source", "weight")
    weight = col("weight").cast("double")
    valid_weights = weights.filter((weight > 0) & (weight < float("inf")))
    return valid_weights.groupBy(_source_join_key(col("source"))).agg(
        F.sum(weight).alias("weight")
    )


def _with_targets(sources: DataFrame, budget: float, max_repeats: int) -> DataFrame:
    """Compute each source's ``target`` word count by water-filling.

    Raises the words per unit of weight until the uncapped sources absorb the remaining budget.
    """
    capacity = col("source_size") * float(max_repeats)
    weight = col("weight")
    words_per_weight, prev_n_capped = 0.0, None
    while True:
        is_capped = capacity <= weight * words_per_weight
        total_words, n_capped, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            count_if(is_capped),
            F.sum(when(is_capped, capacity)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.withColumn(
                "target", least(capacity, weight * words_per_weight)
            ).drop("weight")
        words_per_weight = max(
            words_per_weight,
            (budget * total_words - (capped_words or 0)) / uncapped_weight,
        )
        prev_n_capped = n_capped
