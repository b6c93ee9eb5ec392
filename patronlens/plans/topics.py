"""Recurring topics in reviews, by latent Dirichlet allocation over their stems."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronlens.session import ensure_checkpoint_dir, ship_package

SATISFIED_RATING = 4.0
#: Most frequent stems that tell topics apart; the driver holds one number for each of them and topic.
VOCABULARY = 10_000
#: Added to a topic's occurrences of each stem, and (over all topics) to its occurrences in each review.
STEM_PRIOR, REVIEW_PRIOR = 0.1, 50.0
#: Steps in which the topics of a review settle within one pass.
STEPS = 8
#: Reviews worked on at once, few enough for the processor's cache.
BLOCK = 512
#: Shares of occurrences are added up as multiples of 1 / UNIT, so that their order changes nothing.
UNIT = 1 << 20
TOPIC_SCHEMA = "topic int, n_reviews long, share double, stems array<string>"


def complaint_stems(reviews: DataFrame, stems: DataFrame, below: float = SATISFIED_RATING) -> DataFrame:
    """Stem counts of the reviews rated below ``below``."""
    return stems.join(reviews.where(F.col("overall") < below).select("review_id"), "review_id", "left_semi")


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in pieces of ``BLOCK`` rows."""
    return (batch.slice(at, BLOCK) for batch in batches for at in range(0, batch.num_rows, BLOCK))


def settled(batch: pa.RecordBatch, chance: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Occurrences per review and topic; the places of the reviews' stems; occurrences per such stem and topic.

    ``chance`` holds the probability of each stem (row) in each topic.
    """
    stems = batch.column("stems")
    place, n = (stems.flatten().field(i).to_numpy() for i in range(2))
    length = stems.value_lengths().to_numpy()
    first, review = np.cumsum(length) - length, np.repeat(np.arange(len(length)), length)
    likely, k = chance[place], chance.shape[1]
    held = np.repeat(np.add.reduceat(n, first)[:, None] / k, k, axis=1)
    for _ in range(STEPS):
        parts = likely * (held + REVIEW_PRIOR / k)[review]
        parts *= (n / parts.sum(axis=1))[:, None]
        held = np.add.reduceat(parts, first)
    return held, place, parts


def next_chance(texts: DataFrame, chance: np.ndarray) -> np.ndarray:
    """One pass over all reviews: the stems' probabilities in each topic, given those before."""
    size, k = chance.shape

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k, size))
        for block in blocks(batches):
            _, place, parts = settled(block, chance)
            for of_topic, part in zip(total, parts.T):
                of_topic += np.bincount(place, np.rint(part * UNIT), size)
        cell = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(total.ravel()[cell].astype(np.int64))], ["cell", "n"])

    sums = texts.mapInArrow(added, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    found = np.full(k * size, STEM_PRIOR)
    found[sums["cell"].to_numpy()] += sums["n"].to_numpy() / UNIT
    found = found.reshape(k, size).T
    return found / found.sum(axis=0)


def main_topics(texts: DataFrame, chance: np.ndarray) -> DataFrame:
    """``topic`` (from 0) with the most occurrences in each review."""
    def largest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            yield pa.RecordBatch.from_arrays([pa.array(settled(block, chance)[0].argmax(axis=1).astype(np.int32))], ["topic"])

    return texts.mapInArrow(largest, "topic int")


def topics(stems: DataFrame, k: int = 10, words: int = 10, passes: int = 40, seed: int = 11,
           vocabulary: int = VOCABULARY) -> DataFrame:
    """``k`` topics, most common first: the reviews each one dominates, their share, and its typical stems.

    Stems that most reviews use say nothing about a topic and are left out, so
    reviews that hold no others belong to none. Typical are stems that are frequent
    in the topic and more so than elsewhere. The topics are found by expectation
    maximisation. Each pass reads all reviews where they lie and exchanges only sums
    per stem and topic. The same reviews and settings give the same topics again.
    """
    spark = stems.sparkSession
    ensure_checkpoint_dir(spark)
    ship_package(spark)
    stems = stems.select("review_id", "stem", "count").checkpoint()
    total = stems.select("review_id").distinct().count()
    frequent = (stems.groupBy("stem").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") <= max(total / 2, 1))
                .orderBy(F.desc("n"), "stem").limit(vocabulary).collect())
    if not frequent:
        return spark.createDataFrame([], TOPIC_SCHEMA)
    places = spark.createDataFrame([(r.stem, i) for i, r in enumerate(frequent)], "stem string, place int")
    texts = (stems.join(F.broadcast(places), "stem").groupBy("review_id")
             .agg(F.sort_array(F.collect_list(F.struct("place", "count"))).alias("stems")).select("stems").checkpoint())
    overall = np.array([r.n for r in frequent], float) / sum(r.n for r in frequent)
    chance = np.random.default_rng(seed).random((len(frequent), k)) * overall[:, None]
    chance /= chance.sum(axis=0)
    for _ in range(passes):
        chance = next_chance(texts, chance)
    typical = chance * np.log(np.maximum(chance, 1e-12) / overall[:, None])
    sizes = dict(main_topics(texts, chance).groupBy("topic").count().collect())
    order = sorted(range(k), key=lambda t: (-sizes.get(t, 0), t))
    rows = [(rank, sizes.get(t, 0), sizes.get(t, 0) / total, [frequent[i].stem for i in np.argsort(-typical[:, t], kind="stable")[:words]])
            for rank, t in enumerate(order, 1)]
    return spark.createDataFrame(rows, TOPIC_SCHEMA)
