"""Quality of texts: a regularised quadratic discriminant over document statistics.

Each text becomes a short row of statistics (word lengths, symbols, capitals,
repetition), transformed so that ordinary texts are roughly normal in them. Each
class of labelled texts is then described by the mean and covariance of its rows,
and a text is judged by the difference of the two log densities.

A short text says little about itself, so its row is drawn towards the mean of
all rows. Means and covariances come from sums: Spark adds them up over all
labelled texts, and only one small table reaches the driver.

``measured`` reads the texts once; ``train`` and ``score`` work on its rows. Null
and empty texts are rows like any other, with no words. An id that is labelled
more than once counts as good if any label says so. Without two labels of either
class every text scores the share of good labels, 0 if there are none. Repeated
rows count each time; an empty table gives an empty table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patronlens.llm.bytewords import BYTE_VALUES, blocks, runs, span_hashes, words
from patronlens.llm.tables import stored
from patronlens.session import ship_package

#: Share of the pooled covariance in each class's own, and of the diagonal in both.
POOLED, DIAGONAL = 0.1, 0.05
#: Words in a run that counts as repeated.
RUN = 5
#: A text of so many words is half drawn towards the mean.
HALF_WORDS = 40
STATISTICS = ["words", "word length", "marks", "symbols", "capitals", "digits", "odd endings", "lone symbols",
              "distinct words", "commonest word", "repeated runs", "stops", "line length"]

_KIND = np.zeros(256, np.uint8)  # 0 blank or control, 1 letter, 2 capital, 3 digit, 4 mark, 5 symbol
_KIND[list(range(97, 123)) + list(range(128, 256))] = 1
_KIND[65:91] = 2
_KIND[48:58] = 3
_KIND[[i for i in range(33, 127) if _KIND[i] == 0]] = 5
_KIND[list(b".,;:!?'\"()-")] = 4


def _largest(text: np.ndarray, value: np.ndarray, texts: int) -> np.ndarray:
    out = np.zeros(texts)
    np.maximum.at(out, text, value)
    return out


def _distinct(text: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text and frequency of every distinct hash of a text."""
    order = np.lexsort((hashes, text))
    text, hashes = text[order], hashes[order]
    first = np.flatnonzero(np.r_[True, (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])][: len(text)])
    return text[first], np.diff(np.r_[first, len(text)])


def statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One transformed row for each text, given as UTF-8 bytes and the offsets between texts."""
    texts = len(offsets) - 1
    kind = _KIND[data]
    running = np.zeros(len(data) + 1, np.int64)

    def count(hit: np.ndarray) -> np.ndarray:
        np.cumsum(hit, out=running[1:])
        return np.diff(running[offsets]).astype(float)

    letters, capitals, digits, marks, symbols = (count(kind == k) for k in (1, 2, 3, 4, 5))
    lines, stops = count(data == 10) + 1, count(data == 46)
    filled = np.maximum(letters + capitals + digits + marks + symbols, 1)
    starts, ends, first = words(data, offsets)
    n = np.diff(first).astype(float)
    text = np.repeat(np.arange(texts), np.diff(first))
    many = np.maximum(n, 1)
    share = lambda hit: np.bincount(text[hit], minlength=texts) / many
    last, before = kind[ends - 1], kind[np.maximum(ends - 2, starts)]
    hashes = span_hashes(BYTE_VALUES[data], starts, ends)
    of, times = _distinct(text, hashes)
    at, run_hashes = runs(hashes, first, RUN)
    run_of, _ = _distinct(text[at], run_hashes)
    run_count = np.bincount(text[at], minlength=texts)
    return np.column_stack([
        np.log1p(n),
        np.log(filled / many),
        np.sqrt(marks / filled),
        np.sqrt(symbols / filled),
        np.sqrt(capitals / np.maximum(letters + capitals, 1)),
        np.sqrt(digits / filled),
        np.sqrt(share((last >= 4) & (before >= 4) & (ends - starts > 1))),
        np.sqrt(share((last >= 4) & (ends - starts == 1))),
        np.log(np.maximum(np.bincount(of, minlength=texts), 1)) / np.log(many + 1),
        np.sqrt(_largest(of, times, texts) / many),
        np.sqrt(1 - np.bincount(run_of, minlength=texts) / np.maximum(run_count, 1)) * (run_count > 0),
        np.sqrt(stops / many),
        np.log1p(n / lines)])


def drawn(x: np.ndarray, centre: np.ndarray) -> np.ndarray:
    """Rows of ``statistics`` moved towards ``centre``, all but the number of words, the more the shorter the text."""
    n = np.expm1(x[:, :1])
    return np.column_stack([x[:, :1], (centre + n / (n + HALF_WORDS) * (x - centre))[:, 1:]])


@dataclass
class Model:
    """Per class: share of the labels, mean, inverse of the covariance's Cholesky factor and its log determinant."""

    centre: np.ndarray
    shares: list[float]
    means: list[np.ndarray]
    whiten: list[np.ndarray]
    log_dets: list[float]

    def log_ratio(self, x: np.ndarray) -> np.ndarray:
        """Log density of class 1 minus that of class 0, for each row of ``statistics``."""
        x = drawn(x, self.centre)
        density = [-0.5 * (((x - mean) @ whiten.T) ** 2).sum(axis=1) - log_det
                   for mean, whiten, log_det in zip(self.means, self.whiten, self.log_dets)]
        return density[1] - density[0]

    def scores(self, x: np.ndarray) -> np.ndarray:
        if not self.means:
            return np.full(len(x), self.shares[1])
        z = self.log_ratio(x) + np.log(self.shares[1] / self.shares[0])
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def fit(centre: np.ndarray, sums: dict[int, np.ndarray]) -> Model:
    """The discriminant from each class's sum of outer products of drawn rows that start with a 1."""
    counts = [sums[k][0, 0] if k in sums else 0.0 for k in (0, 1)]
    total = sum(counts)
    shares = [c / total for c in counts] if total else [1.0, 0.0]
    if min(counts) < 2:
        return Model(centre, shares, [], [], [])
    means = [sums[k][0, 1:] / counts[k] for k in (0, 1)]
    own = [sums[k][1:, 1:] / counts[k] - np.outer(means[k], means[k]) for k in (0, 1)]
    pooled = shares[0] * own[0] + shares[1] * own[1]
    whiten, log_dets = [], []
    for covariance in own:
        mixed = (1 - POOLED) * covariance + POOLED * pooled
        mixed = (1 - DIAGONAL) * mixed + DIAGONAL * np.diag(np.diag(mixed)) + 1e-6 * np.eye(len(mixed))
        factor = np.linalg.cholesky(mixed)
        whiten.append(np.linalg.inv(factor))
        log_dets.append(float(np.log(np.diag(factor)).sum()))
    return Model(centre, shares, means, whiten, log_dets)


def measured(docs: DataFrame) -> DataFrame:
    """``docs`` with ``statistics`` in place of ``text``; a column of that name is replaced."""
    ship_package(docs.sparkSession)
    docs = docs.drop("statistics")
    others = [name for name in docs.columns if name != "text"]
    schema = T.StructType([*docs.select(*others).schema.fields, T.StructField("statistics", T.ArrayType(T.DoubleType()))])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.vstack([np.zeros((0, len(STATISTICS))), *(statistics(data, at) for *_, data, at in blocks(batch.column("text")))])
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * x.shape[1], pa.int32()), pa.array(x.ravel()))
            yield pa.RecordBatch.from_arrays([*map(batch.column, others), lists], [*others, "statistics"])

    return docs.mapInArrow(rows, schema)


def _matrix(rows: pa.Array) -> np.ndarray:
    return rows.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), len(STATISTICS))


def train(rows: DataFrame, labels: DataFrame) -> Model:
    """Fit on every row of ``measured`` documents that ``labels`` (``doc_id``, ``quality``) covers."""
    known = labels.where("quality is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    rows = stored(rows.join(known, "doc_id").select("quality", "statistics"), "labelled")
    means = rows.agg(*[F.avg(F.col("statistics")[i]) for i in range(len(STATISTICS))]).first()
    centre = np.array([m or 0.0 for m in means])

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, len(STATISTICS) + 1, len(STATISTICS) + 1))
        for batch in batches:
            x = drawn(_matrix(batch.column("statistics")), centre)
            x = np.column_stack([np.ones(len(x)), x])
            good = batch.column("quality").to_numpy() == 1
            sums += [x[~good].T @ x[~good], x[good].T @ x[good]]
        yield pa.RecordBatch.from_pydict({"cell": np.arange(sums.size), "value": sums.ravel()})

    cells = rows.mapInArrow(products, "cell bigint, value double").groupBy("cell").agg(F.sum("value").alias("value")).collect()
    sums = np.zeros((2, len(STATISTICS) + 1, len(STATISTICS) + 1))
    for cell in cells:
        sums.flat[cell.cell] = cell.value
    return fit(centre, dict(enumerate(sums)))


def score(rows: DataFrame, model: Model, column: str = "score") -> DataFrame:
    """``measured`` documents with their quality from 0 to 1 in place of ``statistics``; a column of that name is replaced."""
    ship_package(rows.sparkSession)
    rows = rows.drop(column)
    shipped = rows.sparkSession.sparkContext.broadcast(model)
    others = [name for name in rows.columns if name != "statistics"]
    schema = T.StructType([*rows.select(*others).schema.fields, T.StructField(column, T.DoubleType())])

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array(shipped.value.scores(_matrix(batch.column("statistics"))))
            yield pa.RecordBatch.from_arrays([*map(batch.column, others), scores], [*others, column])

    return rows.mapInArrow(scored, schema)
