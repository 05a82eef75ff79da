"""Select conversation branches from reply trees.

A *message* has ``conv_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``. Trees
are traversed by pointer jumping: each self-join doubles the distance to the tracked ancestor, so a
thread of n messages takes log2(n) joins. These joins carry only ids and running totals; the texts
are joined back after the branches are selected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    broadcast,
    col,
    collect_list,
    desc,
    inline,
    lit,
    nullif,
    struct,
    when,
)

from forecourt.functions.measures import null_to_zero
from forecourt.operators.frames import union_by_name
from forecourt.operators.joins import lookup_join
from forecourt.operators.ranking import get_top_n
from forecourt.operators.sizes import is_broadcastable
from forecourt.session import setting
from forecourt.sources.scratch import Store, steps, written

MESSAGE_KEY = ("conv_id", "message_id")

# A row of ids compresses to a few bytes in Parquet but takes about a hundred in a hash table.
# Broadcast size estimates must account for this.
ID_COMPRESSION_SETTING = ("spark.sql.sources.fileCompressionFactor", "32")


def to_reply_chains(turns: DataFrame) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` to linear reply chains.

    Every row, including duplicates, becomes a message that replies to the previous one. Null turns
    sort last, and ties are broken by role, then by text.
    """
    order = (asc_nulls_last(name) for name in ("turn", "role", "text"))
    row_number = F.row_number().over(Window.partitionBy("conv_id").orderBy(*order))
    messages = turns.select("conv_id", row_number.alias("message_id"), "role", "text")
    parent_id = nullif(col("message_id") - 1, lit(0))
    return messages.withColumns({"parent_id": parent_id, "score": lit(0.0)})


def select_best_branches(messages: DataFrame, branches: int = 1) -> DataFrame:
    """Return the messages on the top ``branches`` root-to-leaf paths of each conversation.

    Paths are ranked by total score, then by length, then by smallest leaf id. The result has
    ``conv_id``, the path's 1-based rank ``branch`` and its ``branch_score``, plus each message's
    0-based ``position``, ``message_id``, ``role`` and ``text``.

    A message with a null or missing parent is a root. Null scores count as 0, and null is a valid
    id. Rows with the same ids are deduplicated, keeping the first by parent, score, role and text.
    Messages in or below a reply cycle have no root and are dropped.
    """
    id_type = messages.schema["message_id"].dataType
    parent = when(
        col("parent_id").isNotNull(), _node_key(col("parent_id").cast(id_type))
    )
    score = null_to_zero(col("score").cast("double"))
    link = struct(parent.alias("up"), score.alias("score")).alias("link")
    spark = messages.sparkSession
    with steps(spark) as store, setting(spark, *ID_COMPRESSION_SETTING):
        deduplicated = messages.groupBy(*MESSAGE_KEY).agg(F.min(link).alias("link"))
        links = deduplicated.select(
            _node_key(col("message_id")).alias("node"), "link.*"
        )
        jump_tables = _build_jump_tables(
            store(links.withColumn("length", lit(1).cast("long"))), store
        )
        leaves = _select_best_leaves(
            _union_resolved(jump_tables), jump_tables[0], branches
        )
        paths = written(_expand_ancestor_paths(leaves, jump_tables[:-1]))
    return _join_message_content(paths, messages, struct(link, "role", "text"))


def _node_key(message_id: Column) -> Column:
    return struct(col("conv_id").alias("conv_id"), message_id.alias("message_id"))


def _filter_unresolved(jump_table: DataFrame) -> DataFrame:
    return jump_table.filter(col("up").isNotNull())


def _union_resolved(jump_tables: list[DataFrame]) -> DataFrame:
    return union_by_name(jump_tables).filter(col("up").isNull())


def _build_jump_tables(links: DataFrame, store: Store) -> list[DataFrame]:
    """Build jump tables. In table k, ``up`` is the ancestor 2**k levels up, or null past the root.

    ``length`` and ``score`` are totals from the node up to, but excluding, that ancestor. Nodes
    that pass their root are resolved and omitted from later tables, leaving only the deep threads.
    In a tree, every iteration resolves some node, so an unchanged count means only cycles remain.
    """
    jump_tables, previous_count = [links], None
    while (
        count := (unresolved := _filter_unresolved(jump_tables[-1])).count()
    ) not in (0, previous_count):
        ancestors = union_by_name([unresolved, _union_resolved(jump_tables)]).select(
            col("node").alias("up"), struct("up", "score", "length").alias("above")
        )
        if is_broadcastable(unresolved):
            ancestors = ancestors.join(
                broadcast(unresolved.select("up")), "up", "left_semi"
            )
        next_table = lookup_join(unresolved, ancestors, ["up"], "left").select(
            "node",
            "above.up",
            *(
                (col(name) + null_to_zero(f"above.{name}")).alias(name)
                for name in ("score", "length")
            ),
        )
        jump_tables.append(store(next_table))
        previous_count = count
    return jump_tables


def _select_best_leaves(
    resolved: DataFrame, links: DataFrame, branches: int
) -> DataFrame:
    parents = links.select(col("up").alias("node")).distinct()
    leaves = resolved.filter(col("up").isNull()).join(parents, "node", "left_anti")
    order = [desc("score"), desc("length"), col("node")]
    top_leaves = get_top_n(
        leaves.select("*", "node.conv_id"), order, branches, per=["conv_id"]
    )
    return top_leaves.select(
        "node",
        col("place").alias("branch"),
        col("score").alias("branch_score"),
        (col("length") - 1).alias("position"),
    )


def _expand_ancestor_paths(
    leaves: DataFrame, jump_tables: list[DataFrame]
) -> DataFrame:
    """Expand leaves to full paths. Each ancestor is reached by one unique sum of powers of two."""
    paths = leaves
    for power, jump_table in reversed(list(enumerate(jump_tables))):
        position = col("position")
        current = struct("node", position)
        ancestor = struct(
            col("up").alias("node"), (position - 2**power).alias("position")
        )
        path_nodes = when(position >= 2**power, array(current, ancestor)).otherwise(
            array(current)
        )
        paths = paths.join(
            _filter_unresolved(jump_table).select("node", "up"), "node", "left"
        ).select("branch", "branch_score", inline(path_nodes))
    return paths


def _join_message_content(
    paths: DataFrame, messages: DataFrame, content: Column
) -> DataFrame:
    """Add each message's role and text to ``paths``, using the minimum ``content`` of duplicates.

    A single aggregation both deduplicates the messages and joins them to the paths. Messages already
    partitioned by conversation, such as those from :func:`to_reply_chains`, are co-partitioned with
    the paths and need no shuffle. All others are shuffled by message key.
    """
    path_position = struct("branch", "branch_score", "position").alias("place")
    path_positions = paths.select("node.*", path_position).repartition("conv_id")
    return (
        union_by_name(
            [messages.select(*MESSAGE_KEY, content.alias("content")), path_positions]
        )
        .groupBy(*MESSAGE_KEY)
        .agg(F.min("content").alias("content"), collect_list("place").alias("places"))
        .select(
            "conv_id", inline("places"), "message_id", "content.role", "content.text"
        )
    )
