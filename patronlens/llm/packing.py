"""Pack tokenized documents into training sequences of a fixed length.

Documents are cut into pieces: full sequences as long as they last, then the
rest. How the rests share sequences is a cutting-stock problem over the counts
of their lengths. Column generation solves its linear program: the current
prices of the lengths go into a knapsack, whose best filling becomes the next
pattern, until no filling is worth more than a sequence. Patterns are used as
often as the rounded solution says; the few pieces left over are placed best-fit
by falling length. Then pieces are ranked within their length and take the
patterns' slots in turn.

Only the counts of lengths reach the driver, at most one for each length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patronlens.llm.tables import stored
from patronlens.llm.token_files import with_end
from patronlens.llm.tokenizing import encoder, ship_tokenizer
from patronlens.session import ship_package, shuffle_partitions

#: Lengths are rounded up to a multiple of this for the patterns.
STEP = 16


def cut(docs: DataFrame, tokenizer: str, end_id: int, length: int = 2048, keep_ids: bool = False) -> DataFrame:
    """Encode ``text``, append ``end_id`` and cut: one row per piece.

    Columns: ``doc_id, start, length, ids_crc32, doc_tokens`` and, if asked for,
    ``ids`` (unsigned 32-bit little-endian). A null or empty text has the end id alone.
    """
    ship_package(docs.sparkSession)
    shipped = ship_tokenizer(docs.sparkSession, tokenizer)

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, ids, offsets in encoder(shipped).encode(batch.column("text")):
                ids, offsets = with_end(ids, offsets, end_id)
                tokens = np.diff(offsets)
                count = -(-tokens // length)
                doc = np.repeat(np.arange(b - a), count)
                start = (np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count)) * length
                size = np.minimum(length, tokens[doc] - start)
                data = ids.astype("<u4")
                at = offsets[doc] + start
                crc = [zlib.crc32(data[i:j]) for i, j in zip(at.tolist(), (at + size).tolist())]
                columns = [batch.column("doc_id").slice(a, b - a).take(pa.array(doc)), pa.array(start), pa.array(size),
                           pa.array(crc, pa.int64()), pa.array(tokens[doc])]
                names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
                if keep_ids:
                    ends = np.append(at, len(data)).astype(np.int32) * 4
                    columns.append(pa.Array.from_buffers(pa.binary(), len(doc), [None, pa.py_buffer(ends), pa.py_buffer(data)]))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(columns, names)

    schema = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint"
    return (docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
            .mapInArrow(pieces, schema + ", ids binary" * keep_ids))


def best_filling(prices: np.ndarray, lengths: np.ndarray, room: int) -> tuple[np.ndarray, float]:
    """Most valuable multiset of lengths that fits ``room`` (unbounded knapsack)."""
    value, taken = np.zeros(room + 1), np.full(room + 1, -1)
    fitting = np.searchsorted(lengths, np.arange(room + 1), "right")
    for r in range(1, room + 1):
        value[r] = value[r - 1]
        if fitting[r]:
            worth = value[r - lengths[: fitting[r]]] + prices[: fitting[r]]
            best = int(worth.argmax())
            if worth[best] > value[r]:
                value[r], taken[r] = worth[best], best
    pattern, r = np.zeros(len(lengths)), room
    while r > 0:
        if taken[r] < 0:
            r -= 1
        else:
            pattern[taken[r]] += 1
            r -= lengths[taken[r]]
    return pattern, float(value[room])


def patterns(lengths: np.ndarray, demand: np.ndarray, room: int, gap: float = 1e-3) -> list[tuple[np.ndarray, int]]:
    """Fillings of ``room`` and how often to use each, so that all pieces find a slot.

    ``lengths`` ascend, ``demand`` counts the pieces of each. The linear program
    ends within ``gap`` of its optimum.
    """
    if not len(lengths):
        return []
    most = room // lengths
    basis = list(np.diag(most.astype(float)))
    inverse, use = np.diag(1.0 / most), demand / most
    while True:
        pattern, value = best_filling(inverse.sum(axis=0), lengths, room)
        if value <= 1 + gap:
            break
        change = inverse @ pattern
        ratio = np.full(len(use), np.inf)
        np.divide(use, change, out=ratio, where=change > 1e-9)
        leaving = int(ratio.argmin())
        use = np.maximum(use - ratio[leaving] * change, 0)
        use[leaving] = ratio[leaving]
        inverse[leaving] /= change[leaving]
        change[leaving] = 0
        inverse -= np.outer(change, inverse[leaving])
        basis[leaving] = pattern
    whole = np.floor(use + 1e-6).astype(int)
    chosen = [(p.astype(int), int(n)) for p, n in zip(basis, whole) if n]
    left = np.maximum(demand - sum((p * n for p, n in chosen), np.zeros(len(lengths), int)), 0)
    rooms, fillings = np.zeros(0, int), []
    for i in np.repeat(np.arange(len(lengths)), left)[::-1]:
        spare = np.where(rooms >= lengths[i], rooms, room + 1)
        at = int(spare.argmin()) if len(spare) else 0
        if not len(spare) or spare[at] > room:
            at, rooms = len(rooms), np.append(rooms, room)
            fillings.append(np.zeros(len(lengths), int))
        rooms[at] -= lengths[i]
        fillings[at][i] += 1
    return chosen + [(f, 1) for f in fillings]


def _slots(chosen: list[tuple[np.ndarray, int]], lengths: np.ndarray) -> dict[int, tuple[np.ndarray, ...]]:
    """Per length: first slot, slots in a sequence, and first sequence of each pattern that has it."""
    first_sequence = np.cumsum([0] + [n for _, n in chosen])
    slots = {}
    for i, size in enumerate(lengths.tolist()):
        having = [k for k, (p, _) in enumerate(chosen) if p[i]]
        each = np.array([chosen[k][0][i] for k in having])
        held = each * np.array([chosen[k][1] for k in having])
        slots[size] = np.cumsum(held) - held, each, first_sequence[having]
    return slots


def ranked(pieces: DataFrame, group: str) -> DataFrame:
    """Number the rows of each group from 0 in ``rank``, however large a group is.

    Rows are numbered within hash slices of their group, which then count on
    from each other.
    """
    sliced = pieces.withColumn("_slice", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"),
                                                F.lit(shuffle_partitions(pieces.sparkSession))))
    before = Window.partitionBy(group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (sliced.groupBy(group, "_slice").agg(F.count("*").alias("n"))
              .select(group, "_slice", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_before")))
    within = Window.partitionBy(group, "_slice").orderBy("doc_id", "start", "ids_crc32")
    return (sliced.withColumn("rank", F.row_number().over(within) - 1).join(starts, [group, "_slice"])
            .withColumn("rank", F.col("rank") + F.col("_before")).drop("_slice", "_before"))


def pack(pieces: DataFrame, length: int = 2048) -> DataFrame:
    """Place pieces (see ``cut``) in sequences: adds ``sequence_id`` and ``offset``.

    Every piece gets one place; the pieces of a sequence follow each other from
    offset 0 without gaps and take at most ``length`` ids. No pieces, no rows.
    """
    pieces = pieces.withColumn("_size", F.ceil(F.col("length") / STEP).cast("int"))
    counts = sorted((r["_size"], r["n"]) for r in pieces.groupBy("_size").agg(F.count("*").alias("n")).collect())
    lengths = np.array([s for s, _ in counts], int)
    slots = _slots(patterns(lengths, np.array([n for _, n in counts], int), length // STEP), lengths)

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            sequence = np.zeros(len(frame), np.int64)
            for size, rows in frame.groupby("_size").indices.items():
                first, each, first_sequence = slots[size]
                rank = frame["rank"].to_numpy()[rows]
                k = np.searchsorted(first, rank, "right") - 1
                sequence[rows] = first_sequence[k] + (rank - first[k]) // each[k]
            yield frame.assign(sequence_id=sequence).drop(columns=["_size", "rank"])

    rows = ranked(pieces, "_size")
    kept = [f for f in rows.schema.fields if f.name not in ("_size", "rank")]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept) + ", sequence_id bigint"
    so_far = (Window.partitionBy("sequence_id").orderBy(F.desc("length"), "doc_id", "start", "ids_crc32")
              .rowsBetween(Window.unboundedPreceding, -1))
    return (rows.select(*[f.name for f in kept], "_size", "rank").mapInPandas(place, schema)
            .withColumn("offset", F.coalesce(F.sum("length").over(so_far), F.lit(0))))


def packed_documents(docs: DataFrame, tokenizer: str, end_id: int, length: int = 2048) -> DataFrame:
    """Cut all ``docs`` and place the pieces; the pieces are written once in between."""
    return pack(stored(cut(docs, tokenizer, end_id, length), "pieces"), length)
