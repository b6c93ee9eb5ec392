"""The quality classifier on made-up texts."""

import random
import zlib

import numpy as np
import pyarrow as pa

from patronlens.llm import quality
from patronlens.llm.bytewords import utf8


def prose(draw, n):
    words = ["the", "river", "of", "stone", "a", "walked", "under", "bridge", "and", "morning", "light", "it", "kept", "quiet"]
    text = " ".join(draw.choices(words, k=n))
    return text.capitalize() + "."


def junk(draw, n):
    plain = prose(draw, n)
    return draw.choice([plain.upper().replace(" ", "!! "), plain.replace(" ", "$$$ "), " | ".join(plain.split()), "stone " * n])


def test_statistics_of_known_texts():
    data, offsets = utf8(pa.array(["", "AB cd. x", "a a a a a a a | 12"]))
    rows = dict(zip(quality.STATISTICS, quality.statistics(data, offsets).T))
    assert np.allclose(np.expm1(rows["words"]), [0, 3, 9])
    assert np.allclose(rows["capitals"] ** 2, [0, 2 / 5, 0])
    assert np.allclose(rows["commonest word"] ** 2, [0, 1 / 3, 7 / 9])
    assert np.allclose(rows["lone symbols"] ** 2, [0, 0, 1 / 9])
    assert np.allclose(rows["repeated runs"] ** 2, [0, 0, 2 / 5])


def test_held_out_accuracy(spark, documents):
    draw = random.Random(3)
    truth = [draw.random() < 0.7 for _ in range(1500)]
    docs = documents(*[(prose if good else junk)(draw, draw.randrange(5, 200)) for good in truth])
    held_out = [zlib.crc32(str(i).encode()) % 5 == 0 for i in range(len(truth))]
    labels = spark.createDataFrame([(i, int(t)) for i, t in enumerate(truth) if not held_out[i]], "doc_id bigint, quality int")
    rows = quality.measured(docs)
    scores = {r.doc_id: r.score for r in quality.score(rows, quality.train(rows, labels)).collect()}
    right = [(scores[i] >= 0.5) == truth[i] for i in scores if held_out[i]]
    assert len(scores) == len(truth) and np.mean(right) > 0.97


def test_odd_rows(spark, documents):
    docs = documents((None, "no id"), (1, None), (2, ""), (3, "x" * 300_000), (4, "word " * 90_000), (4, "again"), (5, "one"))
    docs = docs.selectExpr("*", "9 as score", "'own' as statistics")
    labels = spark.createDataFrame([(1, 1), (2, None), (3, 0), (4, 1), (4, 0), (5, 0), (None, 1)], "doc_id bigint, quality int")
    rows = quality.measured(docs)
    got = quality.score(rows, quality.train(rows, labels))
    assert got.columns == ["doc_id", "lang", "source", "n_chars", "score"]
    assert len([r for r in got.collect() if 0 <= r.score <= 1]) == 7
    none = quality.score(rows, quality.train(rows, labels.limit(0))).collect()
    assert {r.score for r in none} == {0.0}
    empty = quality.measured(docs.limit(0))
    assert quality.score(empty, quality.train(empty, labels)).count() == 0
