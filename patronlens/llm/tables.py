"""Helpers shared by the operators: written intermediate tables and word rules."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronlens.session import fresh_path

# White space that separates words: blank and the ASCII controls tab to return.
WORD = r"[^\x20\x09-\x0D]+"
BLANKS = r"[\x20\x09-\x0D]+"


#: Keys up to this number are sent to every executor, to pick or mark rows there (16 MB).
SENT_KEYS = 2_000_000
_written: list[str] = []


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared folder and read it back.

    The copy cuts the lineage: a lost executor costs a read, not a recomputation.
    """
    path = fresh_path(df.sparkSession, name)
    _written.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def only_last_stored(spark: SparkSession) -> Iterator[Callable[[], None]]:
    """Delete the tables that ``stored`` wrote within the block when it ends, all but the last.

    Gives a function that does the same earlier, between the steps of the block.
    """
    start = len(_written)

    def keep_last() -> None:
        for path in _written[start:-1]:
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
        del _written[start:-1]

    yield keep_last
    keep_last()


def sent(keys: DataFrame) -> DataFrame:
    """``keys`` marked for broadcast if they are few enough."""
    return F.broadcast(keys) if keys.count() <= SENT_KEYS else keys


def sifted(rows: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """``rows`` whose long ``column`` is among ``keys``; with many keys, also about one in a hundred others.

    Rows are never exchanged. Many keys are sent as a bitmap of 64 to 128 bits a
    key, at most 256 MB; beyond that, more others pass.
    """
    count = keys.count()
    if count <= SENT_KEYS:
        return rows.join(F.broadcast(keys), column, "left_semi")
    bits = min((count * 64).bit_length(), 31)
    place = F.col(column).bitwiseAND(F.lit((1 << bits) - 1))
    words = (keys.select(F.shiftright(place, 6).alias("word"), F.expr(f"shiftleft(1L, int({column} & 63))").alias("bits"))
             .union(keys.sparkSession.range(1 << (bits - 6)).select("id", F.lit(0).cast("long"))).groupBy("word").agg(F.bit_or("bits").alias("bits")))
    blocks = words.groupBy(F.shiftright("word", 9).alias("_block")).agg(F.sort_array(F.collect_list(F.struct("word", "bits")))["bits"].alias("_words"))
    word = F.get("_words", F.shiftright(place, 6).bitwiseAND(F.lit(511)).cast("int"))
    return (rows.withColumn("_at", F.shiftright(place, 15)).join(F.broadcast(blocks), F.col("_at") == F.col("_block"))
            .where(F.getbit(word, F.col(column).bitwiseAND(F.lit(63)).cast("int")) == 1).select(*rows.columns))


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def work_units(rows: DataFrame, at: list[str], node: str, block: int) -> DataFrame:
    """Rows that share ``at`` as sorted units of bounded size, for comparing all pairs among them.

    A group of more than ``block`` rows is cut into blocks, and every pair of
    blocks is a unit. Adds ``unit``, ``side`` (the row's block) and ``within``:
    whether the unit is a block with itself. Where it is not, only rows of
    different sides are to be compared.
    """
    blocks = rows.groupBy(*at).agg(F.ceil(F.count("*") / block).alias("_blocks")).where("_blocks > 1")
    count = F.coalesce("_blocks", F.lit(1))
    tiles = F.transform(F.sequence(F.lit(0).cast("bigint"), count - 1), lambda other: F.struct(
        F.least(F.col("side"), other).alias("_low"), F.greatest(F.col("side"), other).alias("_high")))
    return (rows.join(blocks, at, "left").withColumn("side", F.pmod(F.xxhash64(node), count)).select("*", F.inline(tiles))
            .withColumn("unit", F.xxhash64(*at, "_low", "_high")).withColumn("within", F.col("_low") == F.col("_high"))
            .drop("_blocks", "_low", "_high").repartition("unit").sortWithinPartitions("unit"))


def whole_units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join and cut batches sorted by ``unit`` so that no unit is split between two."""
    held: list[pa.RecordBatch] = []
    joined = lambda: pa.Table.from_batches(held).combine_chunks().to_batches()[0]
    for batch in batches:
        if not batch.num_rows:
            continue
        unit = batch.column("unit").to_numpy()
        if held and held[-1].column("unit")[-1].as_py() != unit[0]:
            yield joined()
            held = []
        cut = int(np.argmax(unit == unit[-1]))
        if cut:
            held.append(batch.slice(0, cut))
            yield joined()
            held = []
        held.append(batch.slice(cut))
    if held:
        yield joined()
