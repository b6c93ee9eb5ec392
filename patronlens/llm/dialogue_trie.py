"""Shared beginnings of conversations as a tree.

Conversations that start with the same turns share a path from the root. Sorted by
their turns, those that share most stand side by side, so the tree follows from
how many turns neighbours have in common. Taken from the longest to the shortest,
each such link joins two groups, and every join of groups is a branching node
(union-find). Each range of sorted conversations grows its own forest. Nodes that
reach across the edge of a range keep sums that add up, and are merged by the
turns they stand for.

Conversations are ``conv_id, turn, role, text``; other columns are ignored. Turns
are ordered by ``turn`` (null first) and, where it is equal, by a hash of role and
text. Null roles and texts count as empty; rows without ``conv_id`` are left out.
Equal conversations are one entry with a count, so any number of copies costs no
more than one. While conversations are sorted, a turn is 16 bytes of a key,
whatever its length. An empty table has no nodes, not even a root.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patronlens.llm.tables import stored
from patronlens.session import ship_package

#: Distinct conversations whose forest one task grows.
RANGE_ROWS = 100_000
#: Nodes up to this number are sent to every executor to look up parents (about 20 MB).
SENT_NODES = 500_000
#: Bytes of a turn in a key.
TURN = 16
NODE = ("node binary, parent_node binary, parent_conv_id long, conv_id long, depth int, n_convs long, "
        "n_children long, n_leaves long, saved_chars long, ends long")


def sequences(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """``conv_id, key, sizes``: each conversation's turns as joined hashes, and the lengths of their texts.

    ``ids`` (``conv_id``) may add conversations that have no turns.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    mark = F.struct(F.col("turn").isNotNull().alias("numbered"), "turn",
                    F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)).alias("hash"),
                    F.char_length(text).alias("size"))
    rows = turns.select("conv_id", mark.alias("mark"))
    if ids is not None:
        rows = rows.unionByName(ids.select("conv_id"), allowMissingColumns=True)
    rows = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("mark")).alias("marks"))
    return rows.select("conv_id", F.unhex(F.array_join("marks.hash", "")).alias("key"), F.col("marks.size").alias("sizes"))


def shared(a: bytes, b: bytes) -> int:
    """Number of turns that two keys have in common at the start."""
    low, high = 0, min(len(a), len(b)) // TURN
    while low < high:  # the first ``low`` turns agree, more than ``high`` do not
        middle = (low + high + 1) // 2
        if a[low * TURN: middle * TURN] == b[low * TURN: middle * TURN]:
            low = middle
        else:
            high = middle - 1
    return low


class Forest:
    """The tree of sorted, distinct keys, with nodes only where conversations part or end.

    Node ``i`` below ``len(keys)`` is where conversation ``i`` ends. ``low`` and ``high``
    are the first and last conversation that pass through a node.
    """

    def __init__(self, keys: list[bytes]):
        n = len(keys)
        self.depth = [len(key) // TURN for key in keys]
        self.low, self.high = list(range(n)), list(range(n))
        self.parent = [-1] * n
        group, top = list(range(n)), list(range(n))

        def find(i: int) -> int:
            while group[i] != i:
                group[i] = group[group[i]]
                i = group[i]
            return i

        # At equal depth from left to right, so that only the left group can have its node there.
        for minus_depth, i in sorted((-shared(keys[i - 1], keys[i]), i) for i in range(1, n)):
            a, b = find(i - 1), find(i)
            node = top[a] if self.depth[top[a]] == -minus_depth else self._above(top[a], -minus_depth)
            self.parent[top[b]] = node
            self.high[node] = self.high[top[b]]
            group[b], top[a] = a, node
        last = top[find(0)]
        if self.depth[last]:
            self._above(last, 0)

    def _above(self, child: int, depth: int) -> int:
        self.depth.append(depth)
        self.low.append(self.low[child])
        self.high.append(self.high[child])
        self.parent.append(-1)
        self.parent[child] = len(self.depth) - 1
        return self.parent[child]


def grown(rows: pd.DataFrame, left: int, right: int) -> Iterator[tuple]:
    """The nodes of every depth (see ``NODE``) for one range of distinct conversations.

    ``left`` and ``right``: turns that its first and last conversation share with
    the neighbouring ranges, -1 without a neighbour. Nodes up to there are open:
    they get a ``node`` key, and their figures are this range's part of a sum.
    """
    rows = rows.sort_values("key")
    keys, sizes = rows["key"].tolist(), rows["sizes"].tolist()
    forest = Forest(keys)
    n = len(forest.depth)
    order = sorted(range(n), key=lambda v: -forest.depth[v])
    convs = rows["n_convs"].tolist() + [0] * (n - len(keys))
    ends = rows["conv_id"].tolist() + [None] * (n - len(keys))
    least = [e if e is not None else 1 << 63 for e in ends]
    for v in order:
        up = forest.parent[v]
        if up >= 0:
            convs[up] += convs[v]
            least[up] = min(least[up], least[v])

    def before(v: int, depth: int) -> bool:
        """Whether the range before holds this node too."""
        return forest.low[v] == 0 and depth <= left

    def name(v: int, depth: int) -> bytes | None:
        if before(v, depth) or forest.high[v] == len(keys) - 1 and depth <= right:
            return hashlib.sha256(keys[forest.low[v]][: depth * TURN]).digest()[:16]
        return None

    children, leaves, saved = [0] * n, [0] * n, [0] * n
    for v in order:
        up = forest.parent[v]
        for depth in range(forest.depth[v], forest.depth[up] if up >= 0 else -1, -1):
            node, again = name(v, depth), before(v, depth)
            if not children[v] and node is None:
                leaves[v] = 1
            # The first range that holds a node counts its text once and counts it as a child.
            saved[v] += (convs[v] - (not again)) * int(sizes[forest.low[v]][depth - 1]) if depth else 0
            above = up if up >= 0 and depth - 1 == forest.depth[up] else v
            over = name(above, depth - 1) if depth else None
            yield (node, over, least[above] if depth and over is None else None, least[v], depth, convs[v],
                   children[v], leaves[v], saved[v], ends[v] if depth == forest.depth[v] else None)
            children[v] = int(not again)
        if up >= 0:
            children[up] += children[v]
            leaves[up] += leaves[v]
            saved[up] += saved[v]


def members(found: DataFrame) -> DataFrame:
    """``conv_id, same_as`` for ``sequences``: the smallest id among conversations equal to this one."""
    return found.select("conv_id", "key").join(found.groupBy("key").agg(F.min("conv_id").alias("same_as")), "key").drop("key")


def nodes(found: DataFrame) -> DataFrame:
    """One row for each distinct beginning of the ``sequences``, the empty one included.

    ``conv_id`` is the smallest id that starts so, ``n_convs`` their number and
    ``depth`` the number of turns; ``conv_id`` and ``depth`` identify a node.
    ``parent_conv_id`` is that of the node one turn shorter. ``n_leaves`` and
    ``saved_chars`` cover the whole subtree: nodes without children, and characters
    that need not be stored again when each node's last text is stored once. ``ends``
    is the smallest id of the conversations that end here, null if none does.
    """
    ship_package(found.sparkSession)
    distinct = stored(found.groupBy("key").agg(
        F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"), F.first("sizes").alias("sizes")), "conversations")
    ranges = max(1, -(-distinct.count() // RANGE_ROWS))
    placed = stored(distinct.repartitionByRange(ranges, "key").withColumn("range", F.spark_partition_id()), "sorted-conversations")
    by_range = Window.orderBy("range")  # one row for each range
    edges = placed.groupBy("range").agg(F.min("key").alias("first"), F.max("key").alias("last")).select(
        "range", "first", "last", F.lag("last").over(by_range).alias("before"), F.lead("first").over(by_range).alias("after"))

    def grow(rows: pd.DataFrame, edge: pd.DataFrame) -> pd.DataFrame:
        first, last, before, after = edge.iloc[0][["first", "last", "before", "after"]]
        left, right = (-1 if b is None else shared(a, b) for a, b in ((first, before), (last, after)))
        return pd.DataFrame(list(grown(rows, left, right)), columns=[c.split()[0] for c in NODE.split(", ")], dtype=object)

    forests = stored(placed.groupBy("range").cogroup(edges.groupBy("range")).applyInPandas(grow, NODE), "forests")
    whole = forests.where("node is not null").groupBy("node").agg(
        F.min("parent_node").alias("parent_node"), F.lit(None).cast("long").alias("parent_conv_id"), F.min("conv_id").alias("conv_id"),
        F.min("depth").alias("depth"), *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_chars")],
        F.min("ends").alias("ends"))
    whole = stored(whole, "merged-nodes")
    parents = whole.select(F.col("node").alias("parent_node"), F.col("conv_id").alias("merged_parent"))
    parents = F.broadcast(parents) if parents.count() <= SENT_NODES else parents
    return (forests.where("node is null").unionByName(whole).join(parents, "parent_node", "left")
            .select("conv_id", "depth", F.coalesce("parent_conv_id", "merged_parent").alias("parent_conv_id"),
                    "n_convs", "n_children", "n_leaves", "saved_chars", "ends"))
