"""Phrases, held-out sentiment and topics on reviews made up for the tests."""

import math
import random

import numpy as np
import pytest

from patronlens.plans import phrases, sentiment_validation, topics


def test_phrase_strength(spark):
    rows = [(1, 5.0, "a", "x"), (1, 5.0, "a", "x"), (2, None, "a", "x"), (2, None, "a", "y")] + [(3, 2.0, "b", "z")] * 6
    pairs = spark.createDataFrame(rows, "review_id long, overall double, first string, second string")
    got = {r.phrase: tuple(r)[1:] for r in phrases.phrases(pairs).collect()}
    assert got["a x"] == (3, 2, 5.0, pytest.approx(3.412247, abs=1e-6)) and got["a y"][:3] == (1, 1, None)


def test_neighbours_skip_stop_words(spark):
    reviews = spark.createDataFrame([(1, 4.0, "Toy box, the BOX toy"), (2, 1.0, None), (3, None, "Alone")], "review_id long, overall double, text string")
    stops = spark.createDataFrame([("the",)], "term string")
    got = sorted((r.first, r.second) for r in phrases.neighbours(reviews, stops).select("first", "second").toDF("first", "second").collect())
    assert got == [("box", "toy"), ("toy", "box")]


def test_neighbours_count_a_phrase_once_per_review(spark):
    reviews = spark.createDataFrame([(1, 4.0, "Toy box. TOY box, toy"), (2, None, "toy box")], "review_id long, overall double, text string")
    pairs = phrases.neighbours(reviews, spark.createDataFrame([], "term string"))
    assert sorted(tuple(r) for r in pairs.select("review_id", "first", "second", "n").collect()) == [
        (1, "box", "toy", 2), (1, "toy", "box", 2), (2, "toy", "box", 1)]
    assert {r.phrase: tuple(r)[1:4] for r in phrases.phrases(pairs).collect()} == {"toy box": (3, 2, 4.0), "box toy": (2, 1, 4.0)}


def test_held_out_scores_equal_separate_models(spark):
    draw = random.Random(8)
    texts = {i: {s: draw.randrange(1, 4) for s in draw.sample("abcdefgh", draw.randrange(5))} for i in range(60)}
    stars = {i: draw.choice([1.0, 3.0, 4.0, 5.0, None]) for i in texts}
    reviews = spark.createDataFrame(list(stars.items()), "review_id long, overall double")
    stems = spark.createDataFrame([(i, s, n) for i, words in texts.items() for s, n in words.items()], "review_id long, stem string, count int")
    got = {r.review_id: r for r in sentiment_validation.held_out_scores(reviews, stems).collect()}
    assert got.keys() == {i for i, s in stars.items() if s is not None}
    vocabulary = len({s for words in texts.values() for s in words})
    for i, row in got.items():
        others = {c: [texts[j] for j, s in stars.items() if s is not None and j % 5 != i % 5 and (s >= 4) == c] for c in (True, False)}
        chance = lambda s, c: (sum(w.get(s, 0) for w in others[c]) + 1) / (sum(sum(w.values()) for w in others[c]) + vocabulary)
        assert row.score == pytest.approx(sum(n * math.log(chance(s, True) / chance(s, False)) for s, n in texts[i].items()))
    metrics = sentiment_validation.fold_metrics(spark.createDataFrame(list(got.values()))).collect()
    assert sum(r.tp + r.fp + r.fn + r.tn for r in metrics) == len(got)
    assert all(r.accuracy == pytest.approx((r.tp + r.tn) / (r.tp + r.fp + r.fn + r.tn)) for r in metrics)


def test_one_pass_over_topics_equals_a_plain_one(spark):
    draw = random.Random(10)
    texts = [sorted((place, draw.randrange(1, 4)) for place in draw.sample(range(9), draw.randrange(1, 6))) for _ in range(1500)]
    chance = np.random.default_rng(1).dirichlet(np.ones(9), 3).T
    expected = np.full((9, 3), topics.STEM_PRIOR)
    for text in texts:
        held = np.full(3, sum(n for _, n in text) / 3)
        for _ in range(topics.STEPS):
            parts = [chance[place] * (held + topics.REVIEW_PRIOR / 3) for place, _ in text]
            parts = [part / part.sum() * n for part, (_, n) in zip(parts, text)]
            held = sum(parts)
        for part, (place, _) in zip(parts, text):
            expected[place] += part
    table = spark.createDataFrame([(text,) for text in texts], "stems array<struct<place: int, count: int>>")
    assert topics.next_chance(table, chance) == pytest.approx(expected / expected.sum(axis=0), abs=1e-6)


def test_planted_topics_are_found_again(spark):
    draw = random.Random(9)
    planted = [[f"t{t}w{i}" for i in range(12)] for t in range(4)]
    rows = []
    for i in range(400):
        words = draw.choices(planted[i % 4 if i % 10 else 0], k=15) + draw.choices(["toy", "buy", "get"], k=5) + ["everywhere"]
        rows += [(i, w, words.count(w)) for w in set(words)]
    stems = spark.createDataFrame(rows, "review_id long, stem string, count int")
    found = topics.topics(stems, k=4, words=8)
    rows = found.orderBy("topic").collect()
    assert all(len({s[:2] for s in r.stems}) == 1 for r in rows)
    assert len({r.stems[0][:2] for r in rows}) == 4 and rows[0].stems[0].startswith("t0")
    assert sum(r.n_reviews for r in rows) == 400 and sum(r.share for r in rows) == pytest.approx(1)
    assert topics.topics(stems.repartition(7), k=4, words=8).orderBy("topic").collect() == rows
    assert topics.topics(stems.limit(0)).count() == 0
