"""An exact similarity self-join of documents on their sets of word shingles.

1. Each shingle set is hash-partitioned into segments. Sets that share too few segments with other
   sets cannot have a match and are pruned, which eliminates most of a corpus.
2. The remaining texts are deduplicated and added to a partition index.
3. Candidate pairs from the index are verified against their words.

Words are split on ASCII whitespace, with A to Z lowercased. A text shorter than the shingle width
is a single shingle. A null text, or one without words, has no shingles and matches nothing. Texts
are never truncated. Rows with null or duplicate ids are compared by text like any other row, and
the similarity threshold is inclusive.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    floor,
    log2,
    monotonically_increasing_id,
    posexplode,
    shiftleft,
    size,
    sort_array,
    struct,
)

from forecourt.functions.measures import null_to_zero
from forecourt.llm.batches import text_udf
from forecourt.llm.columns import text_digest, join_results
from forecourt.llm.partition_index import PartitionIndex
from forecourt.llm.segments import PROFILE_TYPE, JaccardSimilarity
from forecourt.operators.components import connected_components
from forecourt.operators.frames import unique_column_name
from forecourt.operators.joins import Dimension, lookup_join, star_join
from forecourt.operators.skew import with_group_aggregates
from forecourt.sources.scratch import Store, steps, written

SHINGLE_SIZE = 5
THRESHOLD = 0.8

# Node ids stay below 2 ** NODE_BITS in jobs of up to 2 ** 24 tasks.
NODE_BITS = 57


def with_components(
    documents: DataFrame, width: int = SHINGLE_SIZE, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``n_shingles`` and ``component_id`` to ``documents`` (``doc_id``, ``text``).

    Two documents are linked if their sets of ``width``-word shingles have a Jaccard similarity of
    at least ``threshold``. ``component_id`` is the smallest id in the row's connected component,
    including its own; it is null only if all of them are. See the module docstring for edge cases.
    """
    with _open_self_join(documents, width, threshold) as join:
        members = join.members().select("key", "size", "first.id").distinct()
        members = written(members.toDF("key", "n_shingles", "component_id"))
    return join_results(documents, _document_key(), members)


def drop_near_duplicates(
    documents: DataFrame, width: int = SHINGLE_SIZE, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the row with the smallest id in each component found by :func:`with_components`.

    Documents without words are never near-duplicates. Rows with the same id and text are
    deduplicated.
    """
    key_column = unique_column_name("_key", documents)
    with _open_self_join(documents, width, threshold) as join:
        representatives = join.members().filter(col("key") == col("first"))
        representatives = written(
            representatives.select(col("key").alias(key_column)).distinct()
        )
    deduplicated = documents.withColumn(key_column, _document_key()).dropDuplicates(
        [key_column]
    )
    return deduplicated.join(representatives, key_column, "left_semi").drop(key_column)


def find_similar_pairs(
    documents: DataFrame, width: int = SHINGLE_SIZE, threshold: float = THRESHOLD
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct texts, and a document-to-representative mapping.

    The pairs have ``id_a``, ``id_b`` and their exact ``similarity``. Each text is identified by its
    smallest document id, and the second table maps each ``doc_id`` to that ``representative_id``.
    A group of n near-duplicates yields n * (n - 1) / 2 pairs; :func:`with_components` avoids
    enumerating them.
    """
    with _open_self_join(documents, width, threshold) as join:
        ids = sort_array(array("a", "b"))
        similarity = (col("shared") / col("total")).alias("similarity")
        links = _relabel_edges(join.links(), join.texts.select("node", "first.id"))
        links = links.select(ids[0].alias("id_a"), ids[1].alias("id_b"), similarity)
        members = join.rows_with(join.texts.select("digest", "first"))
        members = members.select("key.id", "first.id").toDF(
            "doc_id", "representative_id"
        )
        return written(links), written(members)


def with_link_counts(
    documents: DataFrame, width: int = SHINGLE_SIZE, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``n_links``, the number of other rows that each document is similar to.

    Exact copies and duplicate rows are linked to each other, and are counted without generating
    pairs. A document without words has no links. The cost scales with the number of pairs from
    :func:`find_similar_pairs`.
    """
    with _open_self_join(documents, width, threshold) as join:
        counts = written(join.link_counts())
    return join_results(documents, _document_key(), counts)


@contextmanager
def _open_self_join(
    documents: DataFrame, width: int, threshold: float
) -> Iterator[_SimilaritySelfJoin]:
    if width < 1 or not 0.001 <= threshold <= 1:
        raise ValueError(
            "a shingle has at least one word, and the threshold is from 0.001 to 1"
        )
    similarity = JaccardSimilarity(width, Fraction(threshold).limit_denominator())
    with steps(documents.sparkSession) as store:
        yield _SimilaritySelfJoin(documents, similarity, store)


class _SimilaritySelfJoin:
    """Materialized state of one self-join: row profiles, candidate texts and their index."""

    def __init__(
        self, documents: DataFrame, similarity: JaccardSimilarity, store: Store
    ):
        self._store = store
        rows = documents.select(_document_key().alias("key"), "text")
        profile = text_udf(similarity.profiles, PROFILE_TYPE)("text").alias("profile")
        node = monotonically_increasing_id().alias("node")
        self._profiles = store(
            rows.select("key", profile).select(node, "key", "profile.*")
        )

        candidates = store(self._doubtful_texts())
        candidate_texts = candidates.join(
            rows.withColumnRenamed("key", "first"), "first"
        )
        self.texts = store(candidate_texts.dropDuplicates(["first"]))
        self.index = PartitionIndex(self.texts, similarity, store)

    def members(self) -> DataFrame:
        """Return each row's ``key``, ``size`` and its component's representative key, ``first``.

        Links to leaders build most of each component. The rest of the index is then searched only
        for links between these groups, which skips pairs within a group without losing recall.
        """
        store = self._store
        groups = self.texts.select(
            "node", "digest", "first", col("node").alias("group")
        )
        groups = store(_merged(groups, self.index.links_to_leaders()))
        size_prefix = shiftleft(floor(log2("size")), NODE_BITS)
        with_sizes = with_group_aggregates(groups, "group", size=count("*"))
        groups = store(
            with_sizes.withColumn("group", size_prefix + col("group")).drop("size")
        )

        group_ids = groups.select("node", "group")
        groups = store(
            _merged(
                groups, _relabel_edges(self.index.links_between(group_ids), group_ids)
            )
        )
        with_min_key = with_group_aggregates(
            groups, "group", least=F.min(_nulls_last("first"))
        )
        return self.rows_with(
            store(with_min_key.select("digest", col("least.key").alias("first")))
        )

    def links(self) -> DataFrame:
        """Return every link between two distinct texts exactly once."""
        return self.index.links_between(
            self.texts.select("node", col("node").alias("group"))
        )

    def link_counts(self) -> DataFrame:
        """Return ``n_links`` per ``key``: the number of other rows with equal or similar text."""
        rows = self._profiles.select("key", "key.digest", "size")
        copy_counts = self._store(
            rows.filter(col("size") > 0).groupBy("digest").count()
        )
        texts = self.texts.select("node", "digest").join(copy_counts, "digest")
        links = _relabel_edges(
            self.links(), texts.select("node", struct("digest", "count"))
        )
        neighbor_counts = links.selectExpr(
            "stack(2, a.digest, b.count, b.digest, a.count)"
        )
        totals = (
            copy_counts.union(neighbor_counts)
            .groupBy("digest")
            .agg((F.sum("count") - 1).alias("n_links"))
        )
        joined = lookup_join(rows, self._store(totals), ["digest"], "left")
        return joined.select("key", null_to_zero("n_links").alias("n_links")).distinct()

    def rows_with(self, representatives: DataFrame) -> DataFrame:
        """Look up each row's representative ``first`` by ``digest``, defaulting to its own key."""
        rows = self._profiles.select("key", "key.digest", "size")
        joined = lookup_join(rows, representatives, ["digest"], "left")
        return joined.withColumn("first", coalesce("first", "key"))

    def _doubtful_texts(self) -> DataFrame:
        """Return the texts that may have a match, each with its ``first`` key and one ``node``."""
        screens = self._profiles.select(
            "*", posexplode("screens").alias("number", "listed")
        )
        screen_id = (col("node") * 2 + col("number")).alias("screen")
        screens = screens.select("node", "key", "size", screen_id, "listed.*")
        segments = screens.select("screen", explode("keys").alias("segment"))
        shared_segments = with_group_aggregates(
            segments, "segment", holders=count("*")
        ).filter("holders > 1")
        segment_counts = screens.withColumn("keys", size("keys")).join(
            shared_segments.groupBy("screen").count(), "screen", "left"
        )
        # The text with the fewest unique segments is likely the original of its near-duplicates.
        uniqueness = shiftleft(F.min(col("keys") - null_to_zero("count")), 33) + F.hash(
            F.min("node")
        )
        return (
            segment_counts.filter(null_to_zero("count") >= col("doubt"))
            .groupBy("key.digest", "size")
            .agg(
                F.min("node").alias("node"),
                F.min(_nulls_last("key"))["key"].alias("first"),
                uniqueness.alias("oddity"),
            )
        )


def _document_key() -> Column:
    return struct(col("doc_id").alias("id"), text_digest("text").alias("digest"))


def _nulls_last(key_column: str) -> Column:
    return struct(
        col(key_column)["id"].isNull().alias("is_null"), col(key_column).alias("key")
    )


def _relabel_edges(links: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace the node ids ``a`` and ``b`` in ``links`` with their labels."""
    dimensions = [
        Dimension(labels.toDF(end, f"name_{end}"), [end]) for end in ("a", "b")
    ]
    labeled = star_join(links, *dimensions).drop("a", "b")
    return labeled.withColumnsRenamed({"name_a": "a", "name_b": "b"})


def _merged(groups: DataFrame, links: DataFrame) -> DataFrame:
    """Assign one ``group`` id to all groups connected by ``links``, a table of group id pairs."""
    components = connected_components(links).toDF("group", "component")
    merged = lookup_join(groups, components, ["group"], "left")
    return merged.withColumn("group", coalesce("component", "group")).drop("component")
