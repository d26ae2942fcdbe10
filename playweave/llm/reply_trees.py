"""Find root-to-leaf paths in reply trees using pointer jumping with iterative self-joins.

Each message has a ``conv_id``, a ``message_id`` that is unique within the conversation, the
``parent_id`` it replies to, and a ``score``. Paths and trees are never collected into a single row,
and message text is excluded from the joins.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc,
    isnotnull,
    lit,
    nanvl,
    struct,
    when,
    zeroifnull,
)

from playweave.llm.tables import broadcast_if_small
from playweave.operators.joins import skew_join, union_by_name
from playweave.operators.ranking import add_row_index, top_per_group
from playweave.sources.scratch import materialize

PATH_COLUMNS = ["conv_id", "branch", "path_score", "depth"]


def node(id_col: str = "message_id") -> Column:
    """Build a null-safe composite join key that identifies a message."""
    return struct("conv_id", col(id_col).alias("message_id"))


def build_linear_threads(turns: DataFrame) -> DataFrame:
    """Convert flat conversations to single-branch trees where each row replies to the previous one.

    Rows are ordered by ``turn`` (nulls last), then ``role`` and ``text``; duplicates are preserved.
    The sort is global, so a long conversation is distributed across tasks. Text is included in the
    sort only for rows with the same turn. The input is scanned several times.
    """
    columns = ("conv_id", "turn", "role", "text")
    turn_key = struct("conv_id", "turn").alias("slot")
    keyed = turns.select(*columns, turn_key)
    duplicate_keys = broadcast_if_small(
        keyed.groupBy("slot").count().filter("count > 1").select("slot")
    )
    unique_turns = keyed.join(duplicate_keys, "slot", "left_anti").withColumn(
        "copy", lit(0).cast("long")
    )
    tied_turns = keyed.join(duplicate_keys, "slot", "left_semi")
    all_turns = unique_turns.unionByName(
        add_row_index(tied_turns, [*map(asc_nulls_last, columns)], "copy")
    )
    messages = all_turns.select(*columns, struct("turn", "copy").alias("message_id"))

    order = map(asc_nulls_last, ("conv_id", "message_id.turn", "message_id.copy"))
    indexed = add_row_index(messages.select("conv_id", "message_id"), [*order], "place")
    previous = indexed.select((col("place") + 1).alias("place"), node().alias("before"))
    edges = indexed.join(previous, "place").filter("conv_id <=> before.conv_id")
    # Aggregating proves the join key is unique, so Spark can drop the join if parent_id is unused.
    parent_id = F.min("before.message_id").alias("parent_id")
    parents = edges.groupBy(node().alias("node")).agg(parent_id)
    threaded = messages.withColumn("node", node()).join(parents, "node", "left")
    return threaded.drop("node").withColumn("score", lit(0.0))


def select_best_paths(messages: DataFrame, per_tree: int = 1) -> DataFrame:
    """Return the messages on the top ``per_tree`` root-to-leaf paths of each tree.

    Each row has ``conv_id``, the path's rank (``branch``), mean score (``path_score``) and
    ``depth``, and a ``message_id`` with its zero-based ``position``. Ties are broken by the longer
    path, then the smaller leaf id.

    Null and NaN scores count as 0. A message with a null or missing parent is a root. Duplicate
    message ids are merged, keeping the smallest parent id and the highest score. Messages in or
    below a cycle have no root and are excluded.
    """
    deduplicated = messages.groupBy("conv_id", "message_id").agg(
        F.min("parent_id").alias("parent_id"),
        F.max(nanvl(zeroifnull("score").cast("double"), lit(0.0))).alias("total"),
    )
    levels = _build_ancestor_levels(
        deduplicated.select(
            node().alias("node"),
            when(isnotnull("parent_id"), node("parent_id")).alias("up"),
            lit(1).cast("long").alias("depth"),
            "total",
        )
    )
    parents = (
        levels[0].filter("up IS NOT NULL").select(col("up").alias("node")).distinct()
    )
    leaves = union_by_name(map(_filter_reached_root, levels)).join(
        parents, "node", "left_anti"
    )
    paths = leaves.select(
        "node.conv_id",
        (col("total") / col("depth")).alias("path_score"),
        "depth",
        "node",
        (col("depth") - 1).alias("position"),
    )
    order = [desc("path_score"), desc("position"), "node"]
    path_nodes = materialize(
        top_per_group(paths, ["conv_id"], order, per_tree, rank="branch")
    )
    for exponent, level in reversed([*enumerate(levels[:-1])]):
        path_nodes = path_nodes.unionByName(
            materialize(_get_ancestors(path_nodes, level, 2**exponent))
        )
    return path_nodes.select(*PATH_COLUMNS, "position", "node.message_id")


def _filter_reached_root(level: DataFrame) -> DataFrame:
    return level.filter("up IS NULL")


def _build_ancestor_levels(nodes: DataFrame) -> list[DataFrame]:
    """Build the binary lifting tables, where level k holds each message's 2^k-th ancestor in ``up``.

    Once a message reaches its root, its ``depth`` and ``total`` are final and it is not advanced
    further. If an iteration resolves no messages, only cycles remain and the loop stops.
    """
    levels, pending_count = [materialize(nodes)], None
    while True:
        pending = levels[-1].filter("up IS NOT NULL")
        previous_count = pending_count
        pending_count = pending.count()
        if pending_count in (0, previous_count):
            return levels
        ancestors = union_by_name([pending, *map(_filter_reached_root, levels)]).toDF(
            "up", "further", "steps", "gain"
        )
        next_level = skew_join(pending, ancestors, "up").select(
            "node",
            col("further").alias("up"),
            (col("depth") + zeroifnull("steps")).alias("depth"),
            (col("total") + zeroifnull("gain")).alias("total"),
        )
        levels.append(materialize(next_level))


def _get_ancestors(path_nodes: DataFrame, level: DataFrame, distance: int) -> DataFrame:
    """Return each node's ancestor ``distance`` steps up.

    Halving the distance on successive calls visits every ancestor exactly once.
    """
    pointers = level.filter("up IS NOT NULL").select("node", "up")
    with_ancestor = path_nodes.filter(col("position") >= distance).join(
        pointers, "node"
    )
    return with_ancestor.selectExpr(
        *PATH_COLUMNS, "up AS node", f"position - {distance} AS position"
    )
