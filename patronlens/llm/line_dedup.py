"""Remove lines that repeat, exactly or within a few edits.

If two lines are at most ``edits`` apart and one is cut into ``edits + 1``
segments, at least one segment appears unchanged in the other, near its old
place. So every line is filed under its segments, and probes the segments of
lines that are as long or a little shorter with its own substrings at the few
places they could have moved to. Lines that meet are compared by edit distance,
computed only within the band the limit allows. Whatever its length, edits may
change no more than ``EDIT_SHARE`` of the shorter line.

All lines that meet at a segment are first compared with a few of them, which
joins large groups of copies in linear time. Lines still in different groups are
then compared with each other if they could be close by their letters: an edit
changes the counts of two letters at most, so of ``2 * edits + 2`` classes of
letters two must have the same counts in both lines. That leaves out most variants
of a line that differ by whole words. Everything is DataFrame operations.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronlens.llm.components import components
from patronlens.llm.tables import only_last_stored, sent, sifted, stored

EDITS = 2
#: Share of a line's characters that edits may change; more would turn a short line into another one.
EDIT_SHARE = 0.11
#: Bits of a line's hash that are exchanged with each of its segments; the segment has the other bits of 64.
ID_BITS = 28
#: Masks that reorder the line hashes; the smallest hash in each order leads its segment.
ORDERS = [0, 0x1F3D5B79A2C4E608, 0x3A5C7E9012B4D6F8, 0x5E1F90A7C36B48D2]


def lines(docs: DataFrame) -> DataFrame:
    """Every line that is not blank: its document, place, text without outer blanks, length and hash."""
    return (docs.select("doc_id", "key", F.posexplode(F.split("text", "\n")).alias("place", "line"))
            .withColumn("line", F.btrim("line", F.lit(" \t\r\v\f"))).withColumn("length", F.char_length("line"))
            .where(F.col("length") > 0)
            .withColumn("id", F.xxhash64("line")))


def segment_keys(found: DataFrame, edits: int) -> DataFrame:
    """``segment, id, filed, line``: the hashes under which a line is filed and those that it probes.

    The kinds of keys are rows of a constant, so that one short expression serves all.
    """
    parts = edits + 1
    kinds = [(i, 0, 0, True) for i in range(parts)]
    for i in range(parts):
        for shorter in range(parts):
            low, high = max(-i, shorter - (edits - i)), min(i, shorter + edits - i)
            # At the same length and place the probe is the line's own segment.
            kinds += [(i, shorter, move, False) for move in range(low, high + 1) if shorter or move]
    kind = F.array(*[F.struct(F.lit(i).alias("part"), F.lit(shorter).alias("shorter"), F.lit(move).alias("move"), F.lit(filed).alias("filed"))
                     for i, shorter, move, filed in kinds])
    total, part = F.col("length") - F.col("shorter"), F.col("part")
    size, even = F.expr(f"int((length - shorter) div {parts})"), parts - total % parts  # the last segments take what is left over
    start = size * part + F.greatest(F.lit(0), part - even) + 1 + F.col("move")
    segment = F.substring("line", start, size + F.when(part >= even, 1).otherwise(0))
    return (found.select("id", "line", "length", F.inline(kind))
            .select(F.xxhash64(segment, total, part).alias("segment"), "id", "filed", "line"))


def shared_segments(keyed: DataFrame) -> DataFrame:
    """``short``: the first bits of all segments (see ``segment_keys``) that different lines have.

    Each key is exchanged as one number: first bits of the segment, last bits of the
    line's hash. A few other segments begin alike. Two lines whose hashes end alike
    count as one, which has a chance of one in 250 million.
    """
    low = (1 << ID_BITS) - 1
    both = keyed.select(F.col("segment").bitwiseAND(F.lit(~low)).bitwiseOR(F.col("id").bitwiseAND(F.lit(low))).alias("both"))
    short = F.shiftright("both", ID_BITS)
    return (both.repartition(short).groupBy(short.alias("short")).agg(F.min("both").alias("low"), F.max("both").alias("high"))
            .where("low < high").select("short"))


def _classes(edits: int) -> tuple[int, int]:
    """Number of classes of letters, and bits for each when all share one number."""
    n = 2 * edits + 2
    return n, 63 // n


def letter_keys(texts: DataFrame, edits: int) -> DataFrame:
    """``id, marks, sizes, last, letters``: a key for every two classes of characters.

    ``marks`` holds a few bits of a hash for each class, which tell how often the
    line has each of its characters, and ``sizes`` as many bits of their number.
    ``letters`` is the hash of both for two classes, ``last`` the second of these.
    """
    n, bits = _classes(edits)
    sorted_texts = texts.select("id", F.array_sort(F.split("line", "")).alias("letters"))
    of_class = lambda k: F.filter("letters", lambda c: F.ascii(c) % n == k)
    classes = sorted_texts.select("id", F.array(*map(of_class, range(n))).alias("classes"))
    packed = lambda of: sum(F.shiftleft(F.pmod(of(F.col("classes")[k]), F.lit(1 << bits)).cast("long"), bits * k) for k in range(n))
    marked = classes.select("id", packed(F.xxhash64).alias("marks"), packed(F.size).alias("sizes"))
    kinds = F.array(*[F.struct(*[F.lit(k).alias(c) for c, k in zip("xy", two)]) for two in combinations(range(n), 2)])
    part = lambda packed, c: F.expr(f"shiftright({packed}, {bits} * {c}) & {(1 << bits) - 1}")
    return marked.select("id", "marks", "sizes", F.inline(kinds)).select("id", "marks", "sizes", F.col("y").alias("last"), F.xxhash64(
        "x", "y", *[part(packed, c) for packed in ("marks", "sizes") for c in "xy"]).alias("letters"))


def open_pairs(rest: DataFrame, texts: DataFrame, edits: int) -> DataFrame:
    """``a, b``: lines of different groups that share a segment and a letter key; most pairs come once.

    Two lines may share several segments and many letter keys. They meet at the
    first classes with equal marks and sizes only and, where both are filed under the
    segment, at the smallest such segment. An edit changes the sizes of two classes
    by one at most. Rows are narrow, since each line has a row for every segment and key.
    """
    letters = stored(letter_keys(texts.join(rest.select("id").distinct(), "id", "left_semi"), edits), "letters")
    own = rest.where("filed").groupBy("id").agg(F.collect_set("segment").alias("own"))
    rest = rest.join(own, "id", "left").withColumn("own", F.when(F.col("filed"), F.col("own"))).join(letters, "id")
    columns = ("id", "grp", "marks", "sizes", "own")
    a = rest.where("filed").select("segment", "letters", "last", *[F.col(c).alias(f"{c}_a") for c in columns])
    b = rest.select("segment", "letters", "filed", *[F.col(c).alias(f"{c}_b") for c in columns])
    n, bits = _classes(edits)
    part = lambda c, k: F.shiftright(c, bits * k).bitwiseAND(F.lit((1 << bits) - 1))
    moved = [F.abs(part("sizes_a", k) - part("sizes_b", k)) for k in range(n)]
    equal_before = sum(((part("marks_a", k) == part("marks_b", k)) & (moved[k] == 0) & (F.col("last") > k)).cast("int") for k in range(n))
    first_segment = F.array_min(F.array_intersect("own_a", "own_b")) == F.col("segment")
    return (a.join(b, ["segment", "letters"]).where("grp_a <> grp_b").where(equal_before == 1)
            .where(sum(F.least(m, (1 << bits) - m) for m in moved) <= 2 * edits)
            .where(~F.col("filed") | (F.col("id_a") < F.col("id_b")) & first_segment)
            .select(F.least("id_a", "id_b").alias("a"), F.greatest("id_a", "id_b").alias("b")))


def _near(pairs: DataFrame, texts: DataFrame, edits: int) -> DataFrame:
    a, b = (texts.select(F.col("id").alias(s), F.col("line").alias(f"line_{s}")) for s in "ab")
    allowed = F.least(F.char_length("line_a"), F.char_length("line_b")) * EDIT_SHARE
    apart = F.levenshtein("line_a", "line_b", edits)
    return pairs.join(a, "a").join(b, "b").where((apart >= 0) & (apart <= allowed)).select("a", "b")


def line_groups(found: DataFrame, edits: int = EDITS) -> DataFrame:
    """``id, grp`` of lines (see ``lines``) that others resemble within ``edits``; equal lines share an id."""
    with only_last_stored(found.sparkSession):
        return stored(_line_groups(found, edits), "line-groups")


def _line_groups(found: DataFrame, edits: int) -> DataFrame:
    keyed = segment_keys(found.where(F.col("length") * EDIT_SHARE >= 1), edits)  # others allow no edit
    shared = stored(shared_segments(keyed), "shared-segments")
    short = keyed.withColumn("short", F.shiftright("segment", ID_BITS))
    met = stored(sifted(short, "short", shared).drop("short"), "segments")  # with lines, so nothing is exchanged here
    texts = stored(met.select("id", "line").distinct(), "line-texts")
    members = stored(met.drop("line").distinct(), "segment-members")
    leaders = members.groupBy("segment").agg(F.array_distinct(F.array(*[
        F.min(F.col("id").bitwiseXOR(F.lit(o))).bitwiseXOR(F.lit(o)) for o in ORDERS])).alias("leaders"))
    led = stored(members.join(leaders, "segment").select("id", F.explode("leaders").alias("leader")).where("id <> leader")
                 .select(F.least("id", "leader").alias("a"), F.greatest("id", "leader").alias("b")).distinct(), "led-lines")
    links = stored(_near(led, texts, edits), "line-links")
    groups = components(links)
    members = members.join(groups.select(F.col("node").alias("id"), "component"), "id", "left").select(
        "segment", "id", "filed", F.coalesce("component", "id").alias("grp"))
    split = members.groupBy("segment").agg(F.min("grp").alias("low"), F.max("grp").alias("high")).where("low < high").select("segment")
    rest = stored(members.join(split, "segment", "left_semi"), "open-segments")
    open_ = open_pairs(rest, texts, edits).distinct().join(led, ["a", "b"], "left_anti")
    more = stored(_near(open_, texts, edits), "more-line-links")
    return (groups if more.isEmpty() else components(links.union(more))).select(F.col("node").alias("id"), F.col("component").alias("grp"))


def without_repeated_lines(docs: DataFrame, edits: int = EDITS) -> DataFrame:
    """``docs`` with a shorter ``text`` and ``removed_lines``, their number; a column of that name is replaced.

    Of the lines that resemble each other the first stays, by ``doc_id`` (null
    last) and place. Null and empty texts stay as they are; rows that are equal in
    ``doc_id`` and ``text`` count as one document. An empty table stays empty.
    """
    docs = docs.drop("removed_lines")
    key = F.xxhash64("doc_id", "text")
    found = lines(docs.select("doc_id", key.alias("key"), "text"))
    groups = line_groups(found, edits)
    placed = (found.select("id", F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("doc_id"), "key", "place")
              .join(sent(groups), "id", "left").withColumn("grp", F.coalesce("grp", "id")))
    placed = stored(placed.select("grp", F.struct("doc_id", "key", "place").alias("at")), "placed-lines")
    first = placed.groupBy("grp").agg(F.min("at").alias("first"), F.max("at").alias("last")).where("first < last")
    gone = stored(placed.join(first, "grp").where("at <> first").groupBy("at.key").agg(F.collect_set("at.place").alias("gone")), "removed-lines")
    # The row is packed, so that its columns cannot clash with these names.
    packed = docs.select(F.struct(*docs.columns).alias("row"), key.alias("key"))
    kept = F.array_join(F.filter(F.split("row.text", "\n"), lambda line, i: ~F.array_contains("gone", i)), "\n")
    return (packed.join(gone, "key", "left")
            .select(F.when(F.col("gone").isNull(), F.col("row")).otherwise(F.col("row").withField("text", kept)).alias("row"),
                    F.coalesce(F.size("gone"), F.lit(0)).alias("removed_lines"))
            .select("row.*", "removed_lines"))
