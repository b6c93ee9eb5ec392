"""Near-duplicate lines against all pairs. All lines are made up for the tests."""

import random

from pyspark.sql import functions as F

from patronlens.llm import line_dedup, tables


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def edited(draw, line, edits):
    for _ in range(edits):
        at = draw.randrange(len(line) + 1)
        line = line[:at] + draw.choice(["", "é", "q"]) + line[at + draw.randrange(2):]
    return line


def variants(draw):
    words = "harbour lantern violet compass meadow granite whisper orchid timber falcon".split()
    bases = [" ".join(draw.choices(words, k=k)) for k in (1, 2, 3, 3, 5, 8)]
    found = [edited(draw, line, draw.randrange(4)) for line in bases for _ in range(25)]
    # Variants of one line that differ by a word each.
    for i in range(60):
        parts = bases[-1].split()
        parts[i % 8] = draw.choice(words)
        found.append(" ".join(parts))
    return [line.strip() for line in found] + ["ab", "ac", "ab", "Page 10", "Page 11"]


def test_removed_lines_equal_all_pairs(spark, documents):
    draw = random.Random(12)
    rows = variants(draw)
    group = {line: line for line in rows}

    def find(line):
        while group[line] != line:
            line = group[line]
        return line
    distinct = sorted(group)
    for i, a in enumerate(distinct):
        for b in distinct[:i]:
            if distance(a, b) <= min(2, 0.11 * min(len(a), len(b))):
                group[find(a)] = find(b)
    seen, want = set(), {}
    for i in range(0, len(rows), 5):
        kept = []
        for line in rows[i: i + 5]:
            if not line or find(line) not in seen:
                kept.append(line)
            seen |= {find(line)} if line else set()
        want[i] = ("\n".join(kept), 5 - len(kept))
    docs = documents(*[(i, "\n".join(rows[i: i + 5])) for i in want])
    clashing = docs.select("*", *[F.lit("own").alias(c) for c in ("key", "row", "gone", "_key", "line", "grp", "removed_lines")])
    result = line_dedup.without_repeated_lines(clashing)
    assert {r.doc_id: (r.text, r.removed_lines) for r in result.collect()} == want
    assert result.where("key = 'own' and row = 'own' and gone = 'own' and grp = 'own'").count() == len(want)


def test_many_keys_pass_rows_without_an_exchange(spark, monkeypatch):
    monkeypatch.setattr(tables, "SENT_KEYS", 0)
    rows = spark.range(20_000).select(F.xxhash64("id").alias("segment"), F.col("id").alias("line"))
    found = tables.sifted(rows, "segment", rows.where("line % 10 = 0").select("segment"))
    lines = {r.line for r in found.select("line").collect()}
    assert lines >= set(range(0, 20_000, 10)) and len(lines) < 2_000 + 600
    assert "hashpartitioning(segment" not in found._jdf.queryExecution().toString()


def test_many_shared_segments_remove_the_same_lines(spark, documents, monkeypatch):
    rows = variants(random.Random(5))
    docs = documents(*[(i, "\n".join(rows[i: i + 5])) for i in range(0, len(rows), 5)])
    removed = lambda: sorted((r.doc_id, r.text, r.removed_lines) for r in line_dedup.without_repeated_lines(docs).collect())
    few = removed()
    monkeypatch.setattr(tables, "SENT_KEYS", 0)
    assert removed() == few and sum(r[2] for r in few) > 0


def test_shared_segments_exchange_one_number_a_key(spark):
    segment = lambda n: n << line_dedup.ID_BITS
    keyed = spark.createDataFrame([(segment(1), 5), (segment(1) + 9, 6), (segment(-2), 5), (segment(-2), 5), (segment(-3), -1), (segment(-3), 5)],
                                  "segment long, id long")
    found = line_dedup.shared_segments(keyed)
    assert found._jdf.queryExecution().executedPlan().toString().count("hashpartitioning(") == 1
    assert sorted(r.short for r in found.collect()) == [-3, 1]
