"""Token ids of a corpus in bit-packed blocks.

A token table is a Parquet folder whose rows are blocks of whole documents in
ascending ``doc_id`` order:

| column | meaning |
| --- | --- |
| ``shard``, ``block`` | order of the blocks |
| ``first`` | ids of the shard before this block |
| ``bits`` | width of an id, the least that holds the vocabulary (8 or more) |
| ``doc_ids``, ``lengths`` | the block's documents and their numbers of ids |
| ``payload`` | the ids, ``bits`` each, lowest bit first |

Eight ids fill ``bits`` bytes exactly, so packing and unpacking are eight
strided array operations, and any id can be read by its position alone. Spark's
writer commits the files, on any storage it knows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patronlens.llm.tokenizing import encoder, ship_tokenizer, vocabulary_size
from patronlens.session import ship_package

BLOCKS = ("shard int, block int, first bigint, bits int, doc_ids array<bigint>, lengths array<bigint>, "
          "payload binary")


def id_bits(ids: int) -> int:
    """Bits that hold every id below ``ids``."""
    bits = max(8, (ids - 1).bit_length())
    if bits > 25:
        raise ValueError(f"{ids} ids are more than a token table can hold")
    return bits


def packed(ids: np.ndarray, bits: int) -> bytes:
    groups = -(-len(ids) // 8)
    padded = np.zeros(groups * 8, np.uint32)
    padded[: len(ids)] = ids
    out = bytearray(groups * bits + 4)
    for j in range(8 if groups else 0):
        byte, shift = divmod(j * bits, 8)
        place = np.ndarray((groups,), "<u4", out, byte, (bits,))
        place |= padded[j::8] << np.uint32(shift)
    return bytes(out)


def unpacked(payload: bytes, bits: int, start: int, end: int) -> np.ndarray:
    """Ids ``start`` to ``end`` (exclusive) of a block."""
    first, groups = start // 8, -(-end // 8) - start // 8
    ids = np.empty(max(groups, 0) * 8, np.uint32)
    for j in range(8 if groups > 0 else 0):
        byte, shift = divmod(j * bits, 8)
        place = np.ndarray((groups,), "<u4", payload, first * bits + byte, (bits,))
        ids[j::8] = (place >> np.uint32(shift)) & np.uint32((1 << bits) - 1)
    return ids[start - first * 8: end - first * 8]


def with_end(ids: np.ndarray, offsets: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Append ``end_id`` to every document."""
    return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))


def write_tokens(docs: DataFrame, tokenizer: str, path: str, end_id: int) -> None:
    """Encode ``text`` of every row, append ``end_id``, and write a token table to ``path``.

    Null and empty texts hold the end id alone. Rows that share an id follow
    each other by a hash of their text; rows without an id come first.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shipped = ship_tokenizer(spark, tokenizer)
    bits = id_bits(max(vocabulary_size(shipped), end_id + 1))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, block, first = TaskContext.get().partitionId(), 0, 0
        for batch in batches:
            doc_ids = batch.column("doc_id")
            for a, b, ids, offsets in encoder(shipped).encode(batch.column("text")):
                ids, offsets = with_end(ids, offsets, end_id)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([shard], pa.int32()), pa.array([block], pa.int32()), pa.array([first], pa.int64()),
                     pa.array([bits], pa.int32()), _one_list(doc_ids.slice(a, b - a)), _one_list(pa.array(np.diff(offsets))),
                     pa.array([packed(ids, bits)], pa.binary())],
                    ["shard", "block", "first", "bits", "doc_ids", "lengths", "payload"])
                block, first = block + 1, first + len(ids)

    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]
    (docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
     .repartitionByRange(*order).sortWithinPartitions(*order)
     .mapInArrow(encode, BLOCKS).write.parquet(path))


def _one_list(values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a token table: ``doc_id, start, n_tokens, ids``.

    ``start`` counts the ids of all documents before, ``ids`` holds unsigned
    32-bit little-endian integers.
    """
    ship_package(spark)
    blocks = spark.read.schema(BLOCKS).parquet(path)
    last = blocks.groupBy("shard").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("bigint"), lambda a, n: a + n)).alias("held"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = last.select("shard", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("shard_start"))  # a row per shard
    return (blocks.join(F.broadcast(shards), "shard")
            .select(F.col("shard_start") + F.col("first"), "bits", "doc_ids", "lengths", "payload")
            .toDF("start", "bits", "doc_ids", "lengths", "payload")
            .mapInArrow(_documents(), "doc_id bigint, start bigint, n_tokens bigint, ids binary"))


def _documents() -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                start, bits, payload = (batch.column(c)[i].as_py() for c in ("start", "bits", "payload"))
                doc_ids, lengths = batch.column("doc_ids")[i].values, batch.column("lengths")[i].values
                ends = np.cumsum(lengths.to_numpy())
                starts = ends - lengths.to_numpy()
                ids = unpacked(payload, bits, 0, int(ends[-1])).astype("<u4")
                offsets = np.append(starts, ends[-1]).astype(np.int32) * 4
                yield pa.RecordBatch.from_arrays(
                    [doc_ids, pa.array(starts + start), lengths,
                     pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(ids)])],
                    ["doc_id", "start", "n_tokens", "ids"])
    return documents
