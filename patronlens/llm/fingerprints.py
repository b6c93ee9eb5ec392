"""Document fingerprints: bottom-k sketches of word shingles.

A sketch keeps the ``SIZE`` smallest hashes of a text's distinct shingles,
sorted. Sketches of parts merge into the sketch of the whole, and two of them
estimate resemblance (Jaccard), containment and the number of shingles. All of
it is column expressions, evaluated inside the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronlens.llm.tables import WORD
from patronlens.session import shuffle_partitions

SIZE = 128
WIDTH = 5
#: Shingle hashes keep 48 bits, written as twelve hexadecimal digits.
BITS = 48
#: Documents in a range that is sorted by itself, while there are at most
#: ``TASK_RANGES`` ranges for every shuffle partition; then ranges grow.
SLICE_ROWS = 20_000
TASK_RANGES = 8


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def shingle_hashes(text: Column, width: int = WIDTH) -> Column:
    """Hashes of all runs of ``width`` words; of the whole text if it has fewer words."""
    words = F.transform(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), lambda w: F.xxhash64(w))
    run = lambda h: F.transform(
        F.sequence(F.lit(0), F.size(h) - width),
        lambda i: F.shiftrightunsigned(F.xxhash64(*[h[i + j] for j in range(width)]), 64 - BITS))
    whole = lambda h: F.array(F.shiftrightunsigned(F.xxhash64(h), 64 - BITS))
    return let(words, lambda h: F.when(F.size(h) >= width, run(h)).when(F.size(h) > 0, whole(h))
               .otherwise(F.array().cast("array<bigint>")))


def sketch(text: Column, width: int = WIDTH, size: int = SIZE) -> Column:
    """Bottom-``size`` sketch of a text; empty for a null, empty or blank text."""
    return F.slice(F.sort_array(F.array_distinct(shingle_hashes(F.coalesce(text, F.lit("")), width))), 1, size)


def merged(a: Column, b: Column, size: int = SIZE) -> Column:
    """Sketch of two parts taken together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, size)


def resemblance(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated Jaccard similarity, 0 to 1; 1 for two empty sketches."""
    shared = let(merged(a, b, size), lambda u: F.size(F.array_intersect(u, F.array_intersect(a, b))) / F.size(u))
    return F.when(F.size(a) + F.size(b) == 0, 1.0).otherwise(shared)


def shingle_count(a: Column, size: int = SIZE) -> Column:
    """Estimated number of distinct shingles; exact below ``size``."""
    return F.when(F.size(a) < size, F.size(a).cast("double")).otherwise(
        (size - 1) / (F.element_at(a, -1) / float(1 << BITS)))


def containment(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of the first text's shingles that the second also has."""
    both = resemblance(a, b, size) * shingle_count(merged(a, b, size), size)
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(F.lit(1.0), both / shingle_count(a, size)))


def to_text(a: Column) -> Column:
    return F.array_join(F.transform(a, lambda h: F.lpad(F.hex(h), BITS // 4, "0")), "")


def from_text(fingerprint: Column) -> Column:
    digits = BITS // 4
    return F.transform(F.regexp_extract_all(fingerprint, F.lit(f".{{{digits}}}"), F.lit(0)),
                       lambda h: F.conv(h, 16, 10).cast("bigint"))


def _slice_of(doc_id: Column, bounds: list[int]) -> Column:
    """How many of the sorted ``bounds`` lie at or below the id, by binary search."""
    if not bounds:
        return F.lit(0)
    steps = [1 << b for b in reversed(range(len(bounds).bit_length()))]
    held = F.lit(bounds)
    return F.aggregate(
        F.lit(steps), F.lit(0),
        lambda at, step: F.when((at + step <= len(bounds)) & (F.get(held, at + step - 1) <= doc_id), at + step)
        .otherwise(at))


def with_next(docs: DataFrame, carried: list[str]) -> DataFrame:
    """Add ``next_<column>``: the value in the next document by falling ``doc_id``.

    After the last document comes the first again. Rows that share an id follow
    each other by their carried columns, rows without an id come last. A column that
    is already named ``next_<column>`` is replaced; a table without rows gives none.

    Ids are cut into ranges, each sorted by itself; the first rows of a range also
    visit the end of the range above, where the last row looks for its successor.
    The number of ranges follows the session's shuffle partitions, not the documents.
    """
    spark = docs.sparkSession
    ids = docs.select("doc_id")
    tasks = shuffle_partitions(spark)
    slices = min(max(tasks, ids.count() // SLICE_ROWS), TASK_RANGES * tasks)
    cuts = ids.agg(F.percentile_approx("doc_id", [i / slices for i in range(1, slices)] or [0.5], 100 * slices)
                   .alias("cuts")).first().cuts
    bounds = sorted(set(cuts or []))
    first = {r.s: r.first for r in ids.groupBy(_slice_of(F.col("doc_id"), bounds).alias("s"))
             .agg(F.max("doc_id").alias("first")).collect()}  # a row for each range
    order = sorted(first)
    above = dict(zip(order, order[1:] + order[:1], strict=True))
    firsts = F.lit([first.get(s) for s in range(len(bounds) + 1)]).cast("array<bigint>")
    hosts = F.lit([above.get(s, 0) for s in range(len(bounds) + 1)])
    place = lambda at, guest: F.struct(at.alias("at"), F.lit(guest).alias("guest"))
    at = F.col("slice")
    visits = F.when(F.get(firsts, at).eqNullSafe(F.col("row.doc_id")),
                    F.array(place(at, 0), place(F.get(hosts, at), 1))).otherwise(F.array(place(at, 0)))
    placed = (docs.drop(*[f"next_{c}" for c in carried]).select(F.struct("*").alias("row"))
              .withColumn("slice", _slice_of(F.col("row.doc_id"), bounds)).select("row", F.inline(visits)))
    order_in = Window.partitionBy("at").orderBy(
        "guest", F.col("row.doc_id").desc_nulls_last(), *[F.col(f"row.{c}").desc() for c in carried])
    # One projection for all of them: a second window would shuffle the texts again.
    return (placed.select("*", *[F.lead(f"row.{c}").over(order_in).alias(f"next_{c}") for c in carried])
            .where("guest = 0").select("row.*", *[f"next_{c}" for c in carried]))


def fingerprints(docs: DataFrame) -> DataFrame:
    """Sketch of every document: ``doc_id, text, sketch``; null texts count as empty."""
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("sketch", sketch(F.col("text")))
