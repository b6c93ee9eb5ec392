"""Remove long word sequences that occur more than once in a corpus.

A window of ``width`` words is a repeat if the same words also start anywhere
else, in another text or the same one. Every such window contains a whole block
of about half its length from a fixed grid. So the blocks of each text's grid
are indexed, and every rolling window of block length probes that index. Around
the hits, and only there, all full windows are compared; the words that their
repeats cover are the maximal repeated passages.

Both comparisons work on window hashes packed into arrays: a row holds one slice
of the hash range for a few megabytes of text. Windows that repeat within those
megabytes are settled there and sent on once, however common the passage is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronlens.llm.bytewords import BYTE_VALUES, blocks, runs, span_hashes, words
from patronlens.llm.tables import stored
from patronlens.session import ship_package, shuffle_partitions

#: Row keys up to this number are sent to every executor to pick their texts (16 MB).
SENT_KEYS = 2_000_000
#: Slices of the hash range for each shuffle partition.
SLICES = 4

_PACKED = "slice int, block bigint, at binary, hashes binary, grid binary, keys array<bigint>, firsts array<int>"
_FOUND = "block bigint, at binary, keys array<bigint>, firsts array<int>"


def _row(schema: list[str], **values) -> pa.RecordBatch:
    types = {"slice": pa.int32(), "block": pa.int64(), "at": pa.binary(), "hashes": pa.binary(), "grid": pa.binary(),
             "keys": pa.list_(pa.int64()), "firsts": pa.list_(pa.int32())}
    return pa.RecordBatch.from_arrays([pa.array([values.get(n)], types[n]) for n in schema], schema)


def _packer(width: int, grid: int, slices: int, around: int):
    """Window hashes of texts as rows by hash slice; with ``around``, only those that hold a hit."""
    names = [c.split()[0] for c in _PACKED.split(", ")]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for a, b, data, offsets in blocks(batch.column("text")):
                starts, ends, first = words(data, offsets)
                at, hashes = runs(span_hashes(BYTE_VALUES[data], starts, ends), first, width)
                if around:
                    hits = batch.column("hits").slice(a, b - a)
                    place = hits.flatten().to_numpy() + np.repeat(first[:-1], np.diff(hits.offsets.to_numpy()))
                    change = np.zeros(len(starts) + 2, np.int64)
                    np.add.at(change, np.maximum(place - around, 0), 1)
                    np.add.at(change, place + 1, -1)
                    near = np.cumsum(change)[at] > 0
                    at, hashes = at[near], hashes[near]
                block += 1
                yield _row(names, slice=block % slices, block=block, keys=batch.column("key").slice(a, b - a).to_numpy(), firsts=first[:-1])
                if not len(at):
                    continue
                order = np.argsort(hashes, kind="stable")
                new = np.append(True, np.diff(hashes[order]) != 0)
                group = np.cumsum(new) - 1
                several = np.bincount(group)[group] > 1
                on_grid = (at - first[np.searchsorted(first, at, "right") - 1]) % grid == 0
                indexed = np.zeros(len(at), bool)
                indexed[order[new]] = np.maximum.reduceat(on_grid[order], np.flatnonzero(new))
                here = np.sort(order[several])
                if len(here):
                    yield _row(names, slice=(block + 1) % slices, block=block, at=at[here].astype("<u4").tobytes())
                sent = np.sort(order[new])
                at, hashes, indexed = at[sent], hashes[sent], indexed[sent]
                part = (hashes % np.uint64(slices)).astype(np.int32)
                order = np.argsort(part, kind="stable")
                cut = np.searchsorted(part[order], np.arange(slices + 1))
                for s in np.flatnonzero(np.diff(cut)):
                    own = order[cut[s]: cut[s + 1]]
                    yield _row(names, slice=s, block=block, at=_bytes(np.diff(at[own], prepend=0), 4),
                               hashes=_bytes(hashes[own] >> np.uint64(16 if grid == 1 else 24), 6 if grid == 1 else 5),
                               grid=np.packbits(indexed[own]).tobytes())
    return pack


def _bytes(values: np.ndarray, count: int) -> bytes:
    """The lowest ``count`` bytes of each value, all lowest bytes first, so that zeros compress."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :count].T.tobytes()


def _values(data: bytes, count: int) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(count, -1)
    out = np.zeros((planes.shape[1], 8), np.uint8)
    out[:, :count] = planes.T
    return out.view("<u8").ravel()


def _matcher(hash_bytes: int):
    """Positions of windows whose hash comes from more than one block, and from a grid somewhere."""
    names = [c.split()[0] for c in _FOUND.split(", ")]

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, at, hashes, grid = [], [], [], []
        for batch in batches:
            for row in batch.to_pylist():
                if row["hashes"] is None:  # settled where the text was read
                    yield _row(names, **{n: row[n] for n in names})
                    continue
                hashes.append(_values(row["hashes"], hash_bytes) ^ (np.uint64(row["slice"]) << np.uint64(48)))
                at.append(np.cumsum(_values(row["at"], 4)).astype("<u4"))
                grid.append(np.unpackbits(np.frombuffer(row["grid"], np.uint8), count=len(at[-1])))
                block.append(np.full(len(at[-1]), row["block"]))
        if not hashes:
            return
        block, at, hashes, grid = map(np.concatenate, (block, at, hashes, grid))
        order = np.argsort(hashes, kind="stable")
        first = np.flatnonzero(np.append(True, np.diff(hashes[order]) != 0))
        count = np.diff(np.append(first, len(order)))
        repeated = np.repeat((count > 1) & (np.maximum.reduceat(grid[order], first) > 0), count)
        hits = np.sort(order[repeated])
        block, at = block[hits], at[hits]
        order = np.argsort(block, kind="stable")
        ids, cut = np.unique(block[order], return_index=True)
        for i, a, b in zip(ids.tolist(), cut, np.append(cut[1:], len(order))):
            yield _row(names, block=i, at=at[order[a:b]].tobytes())
    return match


def _by_text(block: pa.Table) -> pa.Table:
    """Turn a block's word positions into positions in each of its texts."""
    keys, firsts, at = [], [], [np.zeros(0, "<u4")]
    for row in block.to_pylist():
        if row["keys"] is not None:
            keys, firsts = np.array(row["keys"], np.int64), np.array(row["firsts"], np.int64)
        else:
            at.append(np.frombuffer(row["at"], "<u4"))
    at = np.unique(np.concatenate(at)).astype(np.int64)
    text = np.searchsorted(firsts, at, "right") - 1
    some, cut = np.unique(text, return_index=True)
    values = (at - firsts[text]).astype(np.int32) if len(at) else np.zeros(0, np.int32)
    return pa.table({"key": pa.array(keys[some] if len(some) else [], pa.int64()),
                     "hits": pa.ListArray.from_arrays(pa.array(np.append(cut, len(at)), pa.int32()), pa.array(values, pa.int32()))})


def repeated_windows(texts: DataFrame, width: int, grid: int = 1, around: int = 0) -> DataFrame:
    """``key, hits``: start words of windows that occur again, for texts that have any.

    Takes ``key, text`` and, with ``around``, ``hits``: then only windows that
    start up to ``around`` words before a hit are compared. With ``grid`` above 1,
    one of the occurrences must lie on its text's grid.
    """
    partitions = shuffle_partitions(texts.sparkSession)
    slices = partitions * SLICES
    found = (texts.mapInArrow(_packer(width, grid, slices, around), _PACKED)
             .repartition(partitions, "slice").mapInArrow(_matcher(6 if grid == 1 else 5), _FOUND))
    per_block = stored(found, "window-hits").groupBy("block").applyInArrow(_by_text, "key bigint, hits array<int>")
    # Equal rows of the input share a key, and so their hits.
    return stored(per_block.groupBy("key").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_set("hits")))).alias("hits")), "hits")


def without_repeats(docs: DataFrame, width: int = 35) -> DataFrame:
    """``doc_id, n_words, n_removed, kept`` for every row of ``docs`` (``doc_id, text``).

    ``kept`` joins the words that no repeated window covers by single blanks.
    All occurrences go, the first included. A null text has no words; texts
    shorter than ``width`` words stay whole.
    """
    ship_package(docs.sparkSession)
    docs = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("key"))
    block = (width + 1) // 2
    anchors = repeated_windows(docs.select("key", "text"), block, grid=block)
    # Where few texts have hits, only their keys travel to pick them out.
    keys = anchors.select("key")
    keys = F.broadcast(keys) if anchors.count() <= SENT_KEYS else keys
    touched = docs.join(keys, "key", "left_semi")
    repeats = repeated_windows(touched.join(anchors, "key").select("key", "text", "hits"), width, around=width - block)
    schema = "doc_id bigint, n_words bigint, n_removed bigint, kept string"
    clean = docs.join(keys, "key", "left_anti").withColumn("hits", F.lit(None).cast("array<int>"))
    return (touched.join(repeats, "key", "left").select("doc_id", "text", "hits")
            .union(clean.select("doc_id", "text", "hits")).mapInArrow(_cutter(width), schema))


def _cutter(width: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, data, offsets in blocks(batch.column("text")):
                starts, ends, first = words(data, offsets)
                change = np.zeros(len(starts) + width + 1, np.int64)
                for i, hits in enumerate(batch.column("hits").slice(a, b - a)):
                    if hits.is_valid:
                        place = hits.values.to_numpy() + first[i]
                        np.add.at(change, place, 1)
                        np.add.at(change, place + width, -1)
                keep = np.cumsum(change)[: len(starts)] == 0
                size = np.where(keep, ends - starts + 1, 0)
                through = np.append(0, np.cumsum(size))
                source = np.repeat(starts - through[:-1], size) + np.arange(through[-1])
                text = np.append(data, 32).astype(np.uint8)[source]
                text[through[1:][keep] - 1] = 32
                edges = through[first]
                last = np.maximum(edges[1:] - 1, edges[:-1])
                kept = [text[x:y].tobytes().decode() for x, y in zip(edges[:-1].tolist(), last.tolist())]
                removed = np.diff(np.append(0, np.cumsum(~keep))[first])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(a, b - a), pa.array(np.diff(first)), pa.array(removed), pa.array(kept, pa.string())],
                    ["doc_id", "n_words", "n_removed", "kept"])
    return cut
