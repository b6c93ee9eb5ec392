"""Near-duplicate embedding vectors.

Candidates share a key of random-hyperplane signs in at least one of several
tables. Within a key, a vector is its randomly rotated signs (one bit a
dimension) and one correction factor. A code and another vector's rotated
coordinates give an unbiased estimate of the cosine with a known error bound.
Only pairs whose bound reaches the threshold are computed in full, and those
decide.

The number of key bits follows the number of vectors, and the number of tables
follows from the wanted recall at the threshold, so groups stay small as the
data grows. Equal vectors count as one with a multiplicity. A key that holds
many vectors is cut into blocks, and each pair of blocks is a unit of work.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronlens.llm.components import components
from patronlens.llm.tables import stored, whole_units, work_units
from patronlens.session import ship_package

#: Chance that a pair exactly at the threshold shares no key.
MISSED = 0.002
#: Vectors a key should hold on average, and vectors in a block of a fuller key.
KEY_VECTORS = 32
BLOCK_VECTORS = 1024
#: Standard errors within which an estimate leaves a pair undecided.
BOUND = 4.0
SEED = 17


def key_plan(vectors: int, threshold: float) -> tuple[int, int]:
    """Sign bits of a key and number of tables."""
    bits = min(48, max(4, math.ceil(math.log2(max(vectors, 1) / KEY_VECTORS + 1))))
    shared = (1 - math.acos(threshold) / math.pi) ** bits
    return bits, math.ceil(math.log(MISSED) / math.log(1 - shared))


def _matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def keyed(vectors: DataFrame, bits: int, tables: int) -> DataFrame:
    """A row for every vector and table: its key there and in all tables before."""
    schema = "node bigint, copies bigint, label int, embedding array<double>, table int, keys array<bigint>, key bigint"

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.array([len(v) for v in batch.column("embedding")])
            for size in np.unique(sizes):
                part = batch.take(pa.array(np.flatnonzero(sizes == size)))
                x = _matrix(part.column("embedding"))
                planes = np.random.default_rng(SEED).standard_normal((size, tables * bits))
                signs = (x @ planes > 0).reshape(len(x), tables, bits)
                keys = (signs << np.arange(bits)).sum(axis=2) + (int(size) << 48)
                for t in range(tables):
                    shown = keys[:, : t + 1]
                    yield pa.RecordBatch.from_arrays(
                        [*(part.column(c) for c in ("node", "copies", "label", "embedding")),
                         pa.array(np.full(len(x), t), pa.int32()),
                         pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * (t + 1), pa.int32()), pa.array(shown.ravel())),
                         pa.array(keys[:, t])], ["node", "copies", "label", "embedding", "table", "keys", "key"])

    return vectors.mapInArrow(rows, schema)


def _earlier(keys: pa.ListArray) -> np.ndarray:
    """Keys in the tables before the current one, a row per vector; the rest never equals another row's."""
    count = np.diff(keys.offsets.to_numpy())
    table = np.repeat(-1 - np.arange(len(count)), count.max()).reshape(len(count), -1)
    at = np.arange(count.max())
    table[at < count[:, None]] = keys.flatten().to_numpy()
    table[at >= count[:, None] - 1] = np.broadcast_to((-1 - np.arange(len(count)))[:, None], table.shape)[at >= count[:, None] - 1]
    return table


def _pairs(group: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of positions with the same value in sorted ``group``, distance by distance."""
    for d in range(1, len(group)):
        i = np.flatnonzero(group[d:] == group[:-d])
        if not len(i):
            return
        yield i, i + d


def _linked(x: np.ndarray, group: np.ndarray, side: np.ndarray, within: np.ndarray, earlier: np.ndarray,
            threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of one group with a cosine at or above the threshold, each in its first table only."""
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    size = x.shape[1]
    rotation = np.linalg.qr(np.random.default_rng(SEED + 1).standard_normal((size, size)))[0]
    turned = unit @ rotation
    code = np.where(turned > 0, 1.0, -1.0) / math.sqrt(size)
    factor = (code * turned).sum(axis=1)
    error = BOUND * np.sqrt(np.maximum(1 - factor**2, 0)) / factor / math.sqrt(max(size - 1, 1))
    found = [(np.zeros(0, int), np.zeros(0, int))]
    for a, b in _pairs(group):
        apart = within[a] | (side[a] != side[b])
        a, b = a[apart], b[apart]
        estimate = (code[a] * turned[b]).sum(axis=1) / factor[a]
        open_ = estimate + error[a] >= threshold
        a, b = a[open_], b[open_]
        linked = (unit[a] * unit[b]).sum(axis=1) >= threshold
        a, b = a[linked], b[linked]
        first = ~(earlier[a] == earlier[b]).any(axis=1)
        # A pair met in an earlier table still counts as connected, but not as a new link.
        found.append((np.where(first, a, -1 - a), b))
    return tuple(np.concatenate(p) for p in zip(*found))


def _roots(a: np.ndarray, b: np.ndarray, node: np.ndarray) -> np.ndarray:
    """Smallest node that each position reaches through the pairs."""
    root = node.copy()
    while len(a):
        before = root.copy()
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, a, low)
        np.minimum.at(root, b, low)
        if (root == before).all():
            break
    return root


def near_vectors(vectors: DataFrame, threshold: float = 0.93) -> DataFrame:
    """Link vectors of equal ``label`` whose cosine is ``threshold`` or more.

    Takes ``vec_id, embedding, label``. Returns for every row ``vec_id, n_links``
    (other vectors linked directly), ``component_id`` (smallest ``vec_id``
    reachable) and ``kept`` (the row names its component). Vectors without a
    label, and those that are null, empty, zero or hold a null or non-finite
    number, link with nothing; vectors of different length never link.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = vectors.select("vec_id", F.col("label").cast("int").alias("label"),
                          F.col("embedding").cast("array<double>").alias("embedding"))
    sound = (F.col("label").isNotNull() & (F.size("embedding") > 0)
             & F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
             & F.exists("embedding", lambda v: v != 0))
    rows = rows.withColumn("embedding", F.when(F.coalesce(sound, F.lit(False)), F.col("embedding")))
    nodes = stored(rows.where("embedding is not null").groupBy("label", "embedding")
                   .agg(F.min("vec_id").alias("least_id"), F.count("*").alias("copies"))
                   .withColumn("node", F.xxhash64("label", "embedding")), "vectors")
    bits, tables = key_plan(nodes.count(), threshold)
    placed = stored(keyed(nodes.select("node", "copies", "label", "embedding"), bits, tables), "vector-keys")
    work = (work_units(placed, ["label", "table", "key"], "node", BLOCK_VECTORS)
            .select("unit", "node", "copies", "embedding", "keys", "side", "within"))
    found = stored(work.mapInArrow(_matcher(threshold), "node bigint, links bigint, root bigint"), "vector-links")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    named = components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    nodes = (nodes.join(links, "node", "left").join(named, "node", "left")
             .withColumn("component", F.coalesce("component", "node")))
    names = nodes.groupBy("component").agg(F.min("least_id").alias("component_id"))
    nodes = nodes.join(names, "component").select(
        "label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    return (rows.join(nodes, ["label", "embedding"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def _matcher(threshold: float):
    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_units(batches):
            unit, node, copies, side = (batch.column(c).to_numpy() for c in ("unit", "node", "copies", "side"))
            within = batch.column("within").to_numpy(zero_copy_only=False)
            sizes = np.array([len(v) for v in batch.column("embedding")])
            links, root = np.zeros(len(unit), np.int64), node.copy()
            for size in np.unique(sizes):
                rows = np.flatnonzero(sizes == size)
                x = _matrix(batch.column("embedding").take(pa.array(rows)))
                a, b = _linked(x, unit[rows], side[rows], within[rows], _earlier(batch.column("keys").take(pa.array(rows))), threshold)
                new, a = a >= 0, np.where(a < 0, -1 - a, a)
                np.add.at(links, rows[a[new]], copies[rows[b[new]]])
                np.add.at(links, rows[b[new]], copies[rows[a[new]]])
                root[rows] = _roots(a, b, node[rows])
            some = (links > 0) | (root != node)
            yield pa.RecordBatch.from_arrays([pa.array(node[some]), pa.array(links[some]), pa.array(root[some])],
                                             ["node", "links", "root"])
    return match
