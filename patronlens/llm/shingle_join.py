"""Near-duplicate documents by an exact Jaccard join of word-shingle sets.

Two sets with Jaccard similarity t or more differ in a bounded number of
shingles. If the hash range is cut into more parts than that, at least one part
holds the same shingles in both. So a set is filed under the hash of each of its
parts, and only sets filed under the same tile (size band, part, content) are
compared. The number of parts grows with the size band. A band also files the
sets up to 1/t times larger, as their smaller partners live there. No pair at or
above the threshold is missed.

Sets that share a tile are first compared with a few leaders of the tile, which
joins most of a large group of copies in linear time. Pairs still in different
groups follow, within each tile.
A comparison starts with bitmaps of hashed shingles: the bits that one set has
alone bound the overlap from above. Pairs that pass are intersected exactly, as
sorted arrays.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronlens.llm.bytewords import LOWER_VALUES, blocks, mixed, runs, span_hashes, words
from patronlens.llm.components import components
from patronlens.llm.tables import sifted, stored, whole_units, work_units
from patronlens.session import ship_package

#: Bits of the bitmap that bounds an overlap.
BITMAP = 2048
#: Further cuts of the hash range for sets that leave too many parts empty.
CUTS = 4
#: Leaders of a tile: its smallest members by each of several orders of the hashes.
ORDERS = [int(v) for v in mixed(np.arange(4, dtype=np.uint64)).view(np.int64)]
#: Sets in a block of a tile that holds more of them.
BLOCK_SETS = 1024
#: Ids up to this number are sent to every executor to pick their texts (16 MB).
SENT_IDS = 2_000_000
_STEP = np.uint64(0x9E3779B97F4A7C15)


def document_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text, A-Z taken as a-z.

    A text of fewer than ``width`` words has its whole word sequence as one
    shingle; a null, empty or blank text has none.
    """
    for a, b, data, offsets in blocks(texts):
        starts, ends, first = words(data, offsets)
        hashes = span_hashes(LOWER_VALUES[data], starts, ends)
        at, shingles = runs(hashes, first, width)
        cut = np.searchsorted(at, first)
        for i in range(b - a):
            count = first[i + 1] - first[i]
            if count >= width:
                yield np.unique(shingles[cut[i]: cut[i + 1]])
            elif count:
                yield span_hashes(hashes, first[i: i + 1], first[i + 1: i + 2])
            else:
                yield np.zeros(0, np.uint64)


def set_digest(shingles: np.ndarray) -> int:
    """64-bit name of a set, as a signed number."""
    return int(mixed(np.array([mixed(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))])).view(np.int64)[0])


class Bands:
    """Size bands and the parts of their sets for one threshold."""

    def __init__(self, threshold: float) -> None:
        self.threshold = threshold
        self.low, self.high = [1], [1]

    def holding(self, size: int) -> range:
        """Bands that hold a possible smaller or equal partner of a set."""
        while self.high[-1] < size:
            self.low.append(self.high[-1] + 1)
            self.high.append(max(self.low[-1], int(self.low[-1] * 1.25)))
        least = int(np.ceil(size * self.threshold - 1e-9))
        return range(bisect_left(self.high, least), bisect_right(self.low, size))

    @lru_cache(maxsize=None)
    def parts(self, band: int) -> tuple[int, int, np.ndarray]:
        """Most shingles in which a pair differs, parts that may be empty, and the parts' bounds."""
        smaller = self.high[band]
        larger = int(smaller / self.threshold + 1e-9)
        differ = int((smaller + larger) * (1 - self.threshold) / (1 + self.threshold) + 1e-9)
        spare = differ // 12
        count = differ + 1 + spare
        return differ, spare, np.array([(p << 64) // count for p in range(1, count)], np.uint64)


def tile_keys(shingles: np.ndarray, bands: Bands) -> np.ndarray:
    """Keys of all tiles of a set. Pairs that differ at all and reach the threshold share one."""
    keys = []
    for band in bands.holding(len(shingles)):
        differ, spare, bounds = bands.parts(band)
        if not differ:
            continue  # such partners are equal sets
        for cut in range(CUTS):
            own = shingles if cut == 0 else np.sort(mixed(shingles ^ np.uint64(cut)))
            ends = np.concatenate([[0], np.searchsorted(own, bounds), [len(own)]])
            sums = np.append(np.uint64(0), np.cumsum(mixed(own ^ _STEP), dtype=np.uint64))
            place = np.arange(len(ends) - 1, dtype=np.uint64) + np.uint64((band * CUTS + cut) << 32)
            held = np.diff(ends) > 0
            last = cut == CUTS - 1
            chosen = slice(None) if last else held
            keys.append(mixed(np.diff(sums[ends])[chosen] + mixed(place[chosen] + _STEP)))
            # An equal part that is empty in both sets files neither. With more than `spare`
            # empty parts both go on to another cut; the last cut files empty parts too.
            if (~held).sum() <= spare:
                break
    return np.concatenate(keys).view(np.int64) if keys else np.zeros(0, np.int64)


def filed(docs: DataFrame, width: int, threshold: float) -> DataFrame:
    """``doc_id, n_shingles, node, keys``: a node is a distinct set, null if empty or without an id."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bands = Bands(threshold)
        for batch in batches:
            ids = batch.column("doc_id")
            size, node, keys = [], [], []
            for i, shingles in enumerate(document_sets(batch.column("text"), width)):
                named = len(shingles) > 0 and ids[i].is_valid
                size.append(len(shingles))
                node.append(set_digest(shingles) if named else None)
                keys.append(tile_keys(shingles, bands) if named else np.zeros(0, np.int64))
            ends = np.cumsum([0, *map(len, keys)])
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(size, pa.int64()), pa.array(node, pa.int64()),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([*keys, np.zeros(0, np.int64)])))],
                ["doc_id", "n_shingles", "node", "keys"])

    return docs.mapInArrow(rows, "doc_id bigint, n_shingles bigint, node bigint, keys array<bigint>")


def node_sets(docs: DataFrame, width: int) -> DataFrame:
    """``node, size, bitmap, shingles`` of every text's set."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(document_sets(batch.column("text"), width))
            bitmaps = np.zeros((len(sets), BITMAP), bool)
            for bitmap, shingles in zip(bitmaps, sets):
                bitmap[(shingles % np.uint64(BITMAP)).astype(np.int64)] = True
            longs = np.packbits(bitmaps, axis=1).view(np.int64)
            ends = np.cumsum([0, *map(len, sets)])
            yield pa.RecordBatch.from_arrays(
                [pa.array([set_digest(s) for s in sets], pa.int64()), pa.array([len(s) for s in sets], pa.int64()),
                 pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1) * longs.shape[1], pa.int32()), pa.array(longs.ravel())),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([*sets, np.zeros(0, np.uint64)]).view(np.int64)))],
                ["node", "size", "bitmap", "shingles"])

    return docs.mapInArrow(rows, "node bigint, size bigint, bitmap array<bigint>, shingles array<bigint>")


def alone(a: str, b: str) -> Column:
    """Number of bits that the first bitmap has and the second lacks."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: F.bit_count(x.bitwiseAND(F.bitwise_not(y)))),
                       F.lit(0), lambda total, n: total + n)


def verified(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """The pairs ``a, b`` whose sets reach the threshold."""
    def side(name: str, *columns: str) -> DataFrame:
        return sets.select(F.col("node").alias(name), *[F.col(c).alias(f"{c}_{name}") for c in columns])

    bound = F.least(F.col("size_a") - alone("bitmap_a", "bitmap_b"), F.col("size_b") - alone("bitmap_b", "bitmap_a"))
    open_ = (pairs.join(side("a", "size", "bitmap"), "a").join(side("b", "size", "bitmap"), "b")
             .where(bound * (1 + threshold) + 1e-6 >= threshold * (F.col("size_a") + F.col("size_b"))).select("a", "b"))

    def exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = np.zeros(batch.num_rows, bool)
            for i, (x, y) in enumerate(zip(batch.column("shingles_a"), batch.column("shingles_b"))):
                x, y = x.values.to_numpy(), y.values.to_numpy()
                shared = len(np.intersect1d(x, y, assume_unique=True))
                keep[i] = shared >= threshold * (len(x) + len(y) - shared) - 1e-9
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    return (open_.join(side("a", "shingles"), "a").join(side("b", "shingles"), "b")
            .select("a", "b", "shingles_a", "shingles_b").mapInArrow(exact, "a bigint, b bigint"))


def _open_pairs(threshold: float):
    """Pairs of one tile in different groups whose bitmaps leave the threshold within reach."""
    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_units(batches):
            unit, node, grp, size, side = (batch.column(c).to_numpy() for c in ("unit", "node", "grp", "size", "side"))
            within = batch.column("within").to_numpy(zero_copy_only=False)
            bitmap = batch.column("bitmap").flatten().to_numpy().reshape(len(unit), -1)
            ends = np.searchsorted(unit, unit, "right")
            found = [np.zeros((0, 2), np.int64)]
            for i, end in enumerate(ends.tolist()):
                j = np.arange(i + 1, end)
                j = j[(grp[j] != grp[i]) & (within[i] | (side[j] != side[i]))
                      & (np.minimum(size[j], size[i]) >= threshold * np.maximum(size[j], size[i]) - 1e-9)]
                if len(j):
                    own = size[i] - np.bitwise_count(bitmap[i] & ~bitmap[j]).sum(axis=1, dtype=np.int64)
                    other = size[j] - np.bitwise_count(bitmap[j] & ~bitmap[i]).sum(axis=1, dtype=np.int64)
                    j = j[np.minimum(own, other) * (1 + threshold) + 1e-6 >= threshold * (size[i] + size[j])]
                    found.append(np.column_stack([np.minimum(node[i], node[j]), np.maximum(node[i], node[j])]))
            found = np.unique(np.concatenate(found), axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], ["a", "b"])
    return pairs


def near_documents(docs: DataFrame, width: int = 5, threshold: float = 0.8) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs`` (``doc_id, text``).

    ``component_id`` is the smallest ``doc_id`` reachable by links. Texts without
    words and rows without an id link with nothing and name themselves.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    sets = stored(filed(docs, width, threshold), "shingle-keys")
    keyed = sets.select("node", F.explode("keys").alias("key"))
    shared = stored(keyed.groupBy("key").agg(F.min("node").alias("low"), F.max("node").alias("high"))
                    .where("low < high").select("key"), "shared-keys")
    # Most keys belong to one set only; they are dropped where they lie.
    members = stored(sifted(keyed, "key", shared).join(shared, "key").distinct(), "tiles")

    wanted = stored(sets.join(members.select("node").distinct(), "node", "left_semi")
                    .groupBy("node").agg(F.min("doc_id").alias("doc_id")), "compared")
    ids = wanted.select("doc_id").distinct()
    texts = docs.join(F.broadcast(ids) if wanted.count() <= SENT_IDS else ids, "doc_id")
    compared = stored(node_sets(texts, width).join(wanted.select("node"), "node", "left_semi").dropDuplicates(["node"]), "sets")

    leaders = members.groupBy("key").agg(F.array_distinct(F.array(*[
        F.min(F.col("node").bitwiseXOR(F.lit(o))).bitwiseXOR(F.lit(o)) for o in ORDERS])).alias("leaders"))
    led = (members.join(leaders, "key").select("node", F.explode("leaders").alias("leader")).where("node <> leader")
           .select(F.least("node", "leader").alias("a"), F.greatest("node", "leader").alias("b")).distinct())
    links = stored(verified(stored(led, "led-pairs"), compared, threshold), "led-links")
    group = components(links)
    members = members.join(group, "node", "left").select("key", "node", F.coalesce("component", "node").alias("grp"))
    split = members.groupBy("key").agg(F.min("grp").alias("low"), F.max("grp").alias("high")).where("low < high").select("key")
    rest = members.join(split, "key", "left_semi").join(compared.select("node", "size", "bitmap"), "node")
    open_ = work_units(rest, ["key"], "node", BLOCK_SETS).mapInArrow(_open_pairs(threshold), "a bigint, b bigint").distinct()
    more = stored(verified(stored(open_, "open-pairs"), compared, threshold), "other-links")
    if not more.isEmpty():
        group = components(links.union(more))

    grouped = sets.select("doc_id", "n_shingles", "node").join(group, "node", "left").withColumn("component", F.coalesce("component", "node"))
    names = grouped.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return grouped.join(names, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
