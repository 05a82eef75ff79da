"""Inverted index for the exact Jaccard similarity join (Deng, Li, Wen and Feng, VLDB 2015).

Each segment of a set is indexed under its own key and under every key obtained by deleting one
shingle. Probing a segment takes up to two *steps*: the first finds sets that match it exactly, the
second finds those that differ by one shingle. A set missed by every probe differs in at least as
many shingles as there were steps. Each set can therefore choose its steps, and picks those with the
shortest posting lists.

A *node* is the id of a distinct text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    dense_rank,
    desc,
    explode,
    flatten,
    greatest,
    inline,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    when,
)

from forecourt.functions.measures import null_to_zero
from forecourt.llm.batches import text_udf
from forecourt.llm.segments import (
    BITMAPS_TYPE,
    ENTRIES_TYPE,
    OVERLAP_TYPE,
    JaccardSimilarity,
)
from forecourt.operators.frames import union_by_name
from forecourt.operators.joins import Dimension, star_join
from forecourt.operators.skew import with_group_aggregates
from forecourt.sources.scratch import Store

# Approximate number of texts hashed into each tile. Long posting lists are split by tile.
TILE = 2048

# Index entries are several times the size of their source text.
ENTRY_SUB_BATCH_BYTES = 1 << 20

POSTING_LIST_KEY = ["key", "is_deletion"]


class PartitionIndex:
    """Posting lists shared by at least two ``texts``, and the probes selected for each text.

    ``texts`` is a materialized table of ``node``, ``text``, shingle set ``size`` and ``oddity``.
    Links are pairs of nodes ``a`` and ``b`` with their ``shared`` and ``total`` shingle counts.
    """

    def __init__(self, texts: DataFrame, similarity: JaccardSimilarity, store: Store):
        self._texts = texts
        self._similarity = similarity
        self._store = store
        self._postings = store(self._shared_entries())
        self._probes = store(_select_cheapest_probes(self._postings))

    def links_to_leaders(self) -> DataFrame:
        """Return verified links from each text to the lowest-``oddity`` text of each list it probes.

        This takes a bounded number of comparisons per text, yet connects most of any cluster of
        near-duplicates, regardless of its size.
        """
        pairs = self._probes.filter(col("node") != col("leader"))
        return self._verified(pairs.select("node", "leader").toDF("a", "b"))

    def links_between(self, groups: DataFrame) -> DataFrame:
        """Return all links between texts that have different ``group`` ids in ``groups``.

        A link can be found from either end, so only the text with the smaller group id probes.
        Assign higher ids to larger groups to minimize the work for their members.
        """
        tile = pmod(F.hash("node"), lit(1 + self._texts.count() // TILE)).alias("tile")
        members = self._postings.join(groups, "node").select(
            *POSTING_LIST_KEY, "node", "group", tile
        )
        probes = self._store(self._probers(members, groups))
        tiled_lists = members.groupBy(*POSTING_LIST_KEY, "tile").agg(
            collect_list(struct("node", "group")).alias("members")
        )
        tiled_lists = self._store(
            tiled_lists.join(
                probes.select(*POSTING_LIST_KEY).distinct(), POSTING_LIST_KEY
            )
        )
        candidate_nodes = F.filter(
            "members", lambda member: member["group"] > col("group")
        )["node"]
        candidates = (
            star_join(probes, Dimension(tiled_lists, POSTING_LIST_KEY, repeats=True))
            .groupBy("node", "band", "tile")
            .agg(
                array_distinct(flatten(collect_list(candidate_nodes))).alias(
                    "candidates"
                )
            )
        )
        bitmaps_udf = text_udf(self._similarity.bitmaps, BITMAPS_TYPE)
        bitmaps = self._store(
            self._texts.select("node", "size", inline(bitmaps_udf("text")))
        )
        # Sort each tile's own bitmaps first, so that the probe rows can be streamed against them.
        pairs = (
            union_by_name(
                [bitmaps.select("*", tile), candidates.join(bitmaps, ["node", "band"])]
            )
            .repartition("tile", "band")
            .sortWithinPartitions("tile", "band", col("candidates").isNotNull(), "node")
            .mapInArrow(self._similarity.plausible_pairs, "a bigint, b bigint")
        )
        return self._verified(pairs)

    def _probers(self, members: DataFrame, groups: DataFrame) -> DataFrame:
        """Return the probes whose posting list has a higher group id than the probing node's."""
        group = col("group")
        num_salts = ceil(col("length") / TILE)
        list_stats = members.groupBy(*POSTING_LIST_KEY).agg(
            F.min(group).alias("low"),
            F.max(group).alias("top"),
            count("*").alias("length"),
        )
        list_stats = list_stats.withColumn(
            "salt", explode(sequence(lit(0), num_salts - 1))
        ).drop("length")
        return (
            self._probes.withColumn("salt", pmod(F.hash("node"), num_salts))
            .join(list_stats, [*POSTING_LIST_KEY, "salt"])
            .filter(~col("is_own_list") | (col("low") < col("top")))
            .join(groups, "node")
            .filter(group < col("top"))
            .select(*POSTING_LIST_KEY, "node", "band", group)
        )

    def _shared_entries(self) -> DataFrame:
        entries_udf = text_udf(
            self._similarity.entries, ENTRIES_TYPE, ENTRY_SUB_BATCH_BYTES
        )
        entries = (
            self._texts.select("node", "oddity", inline(entries_udf("text")))
            .select("*", inline("entries"))
            .drop("entries")
        )
        with_counts = with_group_aggregates(
            entries,
            "key",
            wholes=count_if(~col("is_deletion")),
            deletions=count_if("is_deletion"),
            leader=min_by("node", "oddity"),
        )
        num_exact = col("wholes")
        num_deletions = col("deletions")
        return with_counts.filter(
            (num_exact > 0) & (num_exact + num_deletions > 1)
        ).drop("oddity")

    def _verified(self, pairs: DataFrame) -> DataFrame:
        numerator, denominator = self._similarity.threshold.as_integer_ratio()
        ordered_pairs = pairs.select(
            least("a", "b").alias("a"), greatest("a", "b").alias("b")
        )
        texts = self._texts.select("node", "text")
        text_pairs = star_join(
            self._store(ordered_pairs.distinct()),
            Dimension(texts.toDF("a", "text_a"), ["a"]),
            Dimension(texts.toDF("b", "text_b"), ["b"]),
        )
        overlap = text_udf(self._similarity.overlaps, OVERLAP_TYPE)("text_a", "text_b")
        overlaps = text_pairs.select("a", "b", overlap.alias("overlap"))
        overlaps = self._store(overlaps.select("a", "b", "overlap.*"))
        return overlaps.filter(col("shared") * denominator >= col("total") * numerator)


def _select_cheapest_probes(postings: DataFrame) -> DataFrame:
    """Select the posting lists each node probes, skipping its ``spare_steps`` costliest steps.

    The cost of a step is the number of other nodes it finds. A segment's second step depends on its
    first, so if the second is cheaper, both are assigned their mean cost. Steps without postings
    cost nothing.
    """
    num_exact = col("wholes")
    num_deletions = col("deletions")
    is_exact = ~col("is_deletion")
    segment_window = Window.partitionBy("node", "band", "segment")
    first_cost = null_to_zero(F.sum(when(is_exact, num_exact - 1)).over(segment_window))
    second_cost = F.sum(when(is_exact, num_deletions).otherwise(num_exact)).over(
        segment_window
    )
    with_costs = postings.repartition("node", "band").withColumns(
        {"first": first_cost, "second": second_cost}
    )

    mean_cost = (col("first") + col("second")) / 2
    is_first_step = col("step") == 1
    cost = when(is_first_step, least("first", mean_cost)).otherwise(
        greatest("second", mean_cost)
    )
    cost_window = Window.partitionBy("node", "band").orderBy(
        desc("price"), "segment", "is_own_list"
    )
    is_deletion_probe = is_exact & ~is_first_step
    return (
        with_costs.withColumn(
            "step", explode(when(is_exact, lit([1, 2])).otherwise(lit([2])))
        )
        .select(
            *("node", "band", "segment", "spare_steps", "leader", "key"),
            is_deletion_probe.alias("is_deletion"),
            is_first_step.alias("is_own_list"),
            when(is_deletion_probe, num_deletions).otherwise(num_exact).alias("length"),
            cost.alias("price"),
        )
        .withColumn("is_taken", dense_rank().over(cost_window) > col("spare_steps"))
        .filter(col("is_taken") & (col("length") > col("is_own_list").cast("int")))
        .select("node", "band", *POSTING_LIST_KEY, "is_own_list", "length", "leader")
    )
