"""Remove boilerplate lines shared by many sites, such as notices, licences and share buttons.

Line frequency is a weak signal, since one site may repeat real content on all its pages, so
boilerplate is identified by its distinct site count. Each task builds a HyperLogLog sketch of each
line's sites and the sketches are merged, so even a line on every page costs one small row per task.
Only lines whose estimate is too close to the threshold to trust are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    btrim,
    col,
    collect_set,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    map_from_arrays,
    map_values,
    map_zip_with,
    posexplode_outer,
    sequence,
    size,
    when,
    xxhash64,
)

from forecourt.functions.measures import null_to_zero
from forecourt.llm.columns import WHITE_SPACE, row_key, join_results
from forecourt.operators.joins import lookup_join
from forecourt.sources.scratch import steps, written

MIN_SITES = 5

# A sketch has 2 ** SKETCH_BITS registers, giving a standard error of 1.6%. Estimates within
# twelve standard errors of the threshold are verified with an exact count.
SKETCH_BITS = 12
SKETCH_ERROR_MARGIN = 0.2


def remove_boilerplate(
    documents: DataFrame,
    min_sites: int = MIN_SITES,
    site: Column | str = "source",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove lines that occur on at least ``min_sites`` distinct sites from ``documents``.

    Lines are split on line feeds, trimmed and compared by a 64-bit hash. All other lines, including
    blank ones, are left unchanged. Adds ``n_lines`` and ``n_removed``.

    All rows are preserved, even if their text becomes empty. A null text stays null and has no
    lines. Null is a valid site and id, and duplicate rows do not increase a line's site count.
    """
    key = row_key(id_column, text_column)
    boilerplate = find_boilerplate_lines(documents, min_sites, site, text_column)
    matches = lookup_join(
        _explode_line_hashes(documents, key, text_column),
        boilerplate,
        ["line"],
        "left_semi",
    )
    removals = matches.groupBy(col("owner").alias("key")).agg(
        collect_set("place").alias("places")
    )
    text = col(text_column)

    def build_output_columns(removal: Column) -> dict[str, Column]:
        positions = removal["places"]
        lines = F.split(text, "\n")
        return {
            text_column: when(positions.isNull(), text).otherwise(
                _remove_lines_at(lines, positions)
            ),
            "n_lines": null_to_zero(array_size(lines)),
            "n_removed": null_to_zero(array_size(positions)),
        }

    return join_results(documents, key, written(removals), build_output_columns)


def find_boilerplate_lines(
    documents: DataFrame,
    min_sites: int = MIN_SITES,
    site: Column | str = "source",
    text_column: str = "text",
) -> DataFrame:
    """Return each boilerplate line's hash (``line``), site count (``sites``) and ``is_exact``."""
    if min_sites < 2:
        raise ValueError("a line takes at least two sites to be shared")
    lines = _explode_line_hashes(documents, xxhash64(site), text_column)
    site_count = col("sites")
    with steps(documents.sparkSession) as store:
        estimate = hll_sketch_estimate(hll_sketch_agg("owner", SKETCH_BITS))
        approx_counts = lines.groupBy("line").agg(estimate.alias("sites"))
        approx_counts = store(
            approx_counts.filter(site_count >= min_sites * (1 - SKETCH_ERROR_MARGIN))
        )
        is_above_margin = site_count > min_sites * (1 + SKETCH_ERROR_MARGIN)

        borderline = lookup_join(
            lines, store(approx_counts.filter(~is_above_margin)), ["line"], "left_semi"
        )
        exact_counts = borderline.groupBy("line").agg(
            count_distinct("owner").alias("sites")
        )
        confirmed = exact_counts.filter(site_count >= min_sites).withColumn(
            "is_exact", lit(True)
        )
        estimated = approx_counts.filter(is_above_margin).withColumn(
            "is_exact", lit(False)
        )
        return written(estimated.unionByName(confirmed))


def _explode_line_hashes(
    documents: DataFrame, owner: Column, text_column: str
) -> DataFrame:
    """Return the ``owner``, position (``place``) and hash (``line``) of each non-blank line."""
    split = documents.select(
        owner.alias("owner"), F.split(text_column, "\n").alias("lines")
    )
    lines = split.select("owner", posexplode_outer("lines").alias("place", "line"))
    hashed = lines.withColumn("line", xxhash64(btrim("line", lit(WHITE_SPACE))))
    blank_hash = xxhash64(lit(""))
    null_hash = xxhash64(lit(None))
    return hashed.filter(~col("line").isin(blank_hash, null_hash))


def _remove_lines_at(lines: Column, positions: Column) -> Column:
    """Drop the lines at ``positions`` and join the rest. Zips two maps to run in linear time."""
    indexed_lines = map_from_arrays(sequence(lit(0), size(lines) - 1), lines)
    to_remove = map_from_arrays(positions, positions)
    remaining = map_zip_with(
        indexed_lines, to_remove, lambda _, line, pos: when(pos.isNull(), line)
    )
    return array_join(map_values(remaining), "\n")
