"""Toxicity of texts: a string-kernel support vector machine over words.

Two words are alike by the letter triples they share in order, gaps allowed at a
price (the gap-weighted subsequence kernel). An insult with inserted characters
or a new ending stays close to the one that was learned. Punctuation inside a
word is skipped and letters spelled apart ("i d i o t") count as one word.

A linear SVM over Nyström features of that kernel separates words of toxic texts
from words of clean ones. The landmarks are words typical of toxic texts. As the
kernel is an inner product of triple counts, the trained machine folds into one
weight for each triple, and a word's margin is a sum of table look-ups. A
logistic model then turns the number of distinct words beyond several margins
into the text's score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patronlens.llm.bytewords import LOWER_VALUES, blocks, span_hashes, words
from patronlens.session import ship_package

#: Labelled documents of each class that training reads at most.
TRAIN_DOCS = 600
#: Longer texts are left out of training, never out of scoring.
TRAIN_CHARS = 50_000
#: Bytes of text and number of words that training works on at once, which bounds its memory.
TRAIN_BLOCK, TRAIN_WORDS = 1 << 18, 4_000
LANDMARKS = 192
DECAY = 0.6
#: Distances between the letters of a triple; up to two inserted letters are bridged.
GAPS = [(1, 1), (1, 2), (2, 1), (1, 3), (2, 2), (3, 1)]
RIDGE = 2e-4
#: Margins at which a text's words are counted.
MARGINS = (0.2, 0.3, 0.45, 0.6)

# Letters and digits as 6-bit symbols; 0 marks a word's start, 63 is skipped.
# Letters beyond ASCII are told apart by their last byte.
_SYMBOL = np.full(256, 63, np.int32)
_SYMBOL[97:123] = _SYMBOL[65:91] = np.arange(1, 27)
_SYMBOL[48:58] = 27
_SYMBOL[0x80:0xC0] = 28 + np.arange(64) % 32


def units(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spans and text of every word; a run of single characters is one word."""
    starts, ends, first = words(data, offsets)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    single = ends - starts == 1
    joins = np.zeros(len(starts), bool)
    joins[1:] = single[1:] & single[:-1] & (text[1:] == text[:-1])
    heads = np.flatnonzero(~joins)
    return starts[heads], ends[np.append(heads[1:], len(starts)) - 1] if len(heads) else ends, text[heads]


def triples(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """Word number and code of all letter triples, by gaps, with the gaps' weight."""
    size = ends - starts + 1
    through = np.cumsum(size)
    word = np.repeat(np.arange(len(starts)), size)
    at = np.arange(len(word)) - np.repeat(through - size, size)
    symbol = np.where(at == 0, 0, _SYMBOL[data[np.maximum(np.repeat(starts, size) + at - 1, 0)]])
    word, symbol = word[symbol != 63], symbol[symbol != 63]
    for a, b in GAPS:
        n = max(len(word) - a - b, 0)
        same = np.flatnonzero(word[:n] == word[a + b:])
        yield word[same], symbol[same] << 12 | symbol[same + a] << 6 | symbol[same + a + b], DECAY ** (a + b - 2)


def similarity(data, starts, ends, weights: np.ndarray) -> np.ndarray:
    """Sum of ``weights`` over each word's triples, by the length of its feature vector."""
    total, norm = np.zeros(len(starts)), np.zeros(len(starts))
    for word, code, weight in triples(data, starts, ends):
        total += np.bincount(word, weights[code] * weight, len(starts))
        norm += np.bincount(word, minlength=len(starts)) * weight**2
    return total / np.sqrt(np.maximum(norm, 1))


def fit_svm(x: np.ndarray, toxic: np.ndarray, clean: np.ndarray, ridge: float) -> np.ndarray:
    """Linear SVM with squared hinge loss; the last coefficient is the intercept.

    Each row of ``x`` counts as toxic and as clean with the given weights. Rows
    are summed in portions, so the fit needs little memory beside ``x``.
    """
    coefficients = np.zeros(x.shape[1] + 1)
    for _ in range(8):
        left, right = ridge * np.eye(len(coefficients)), np.zeros(len(coefficients))
        for i in range(0, len(x), TRAIN_WORDS):
            part = np.column_stack([x[i: i + TRAIN_WORDS], np.ones(len(x[i: i + TRAIN_WORDS]))])
            margin = part @ coefficients
            more, less = toxic[i: i + TRAIN_WORDS] * (margin < 1), clean[i: i + TRAIN_WORDS] * (margin > -1)
            left += (part * (more + less)[:, None]).T @ part
            right += part.T @ (more - less)
        new = np.linalg.solve(left, right)
        if np.abs(new - coefficients).max() < 1e-4:
            break
        coefficients = new
    return coefficients


def fit_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 1e-3) -> np.ndarray:
    x = np.column_stack([x, np.ones(len(x))])
    coefficients = np.zeros(x.shape[1])
    keep = ridge * np.eye(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ coefficients, -30, 30)))
        step = np.linalg.solve((x * (weight * np.maximum(p * (1 - p), 1e-6))[:, None]).T @ x + keep,
                               x.T @ (weight * (y - p)) - keep @ coefficients)
        coefficients = coefficients + step * min(1.0, 5 / max(np.abs(step).max(), 1e-9))
        if np.abs(step).max() < 1e-6:
            break
    return coefficients


@dataclass
class Model:
    triple_weights: np.ndarray
    intercept: float
    document: np.ndarray

    def pooled(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Per text: distinct words beyond each margin, also as a share, and the largest margin."""
        starts, ends, text = units(data, offsets)
        texts = len(offsets) - 1
        distinct, sample, which = np.unique(span_hashes(LOWER_VALUES[data], starts, ends), return_index=True, return_inverse=True)
        margin = similarity(data, starts[sample], ends[sample], self.triple_weights) + self.intercept
        pair = np.unique(text * max(len(distinct), 1) + which)
        text, margin = pair // max(len(distinct), 1), margin[pair % max(len(distinct), 1)]
        n = np.bincount(text, minlength=texts)
        most = np.full(texts, -1.0)
        np.maximum.at(most, text, margin)
        beyond = [np.bincount(text[margin > m], minlength=texts) for m in MARGINS]
        return np.column_stack([*map(np.log1p, beyond), *(np.sqrt(b / np.maximum(n, 1)) for b in beyond), np.clip(most, -1, 2)])

    def scores(self, texts: pa.Array | pa.ChunkedArray) -> np.ndarray:
        out = np.zeros(len(texts))
        for a, b, data, offsets in blocks(texts):
            z = self.pooled(data, offsets) @ self.document[:-1] + self.document[-1]
            out[a:b] = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
        return out


def _vocabulary(texts: list[str], toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes and spans of the distinct words of labelled texts, and the share of toxic and of clean texts with each."""
    found, length = [], 0
    for a, _, data, offsets in blocks(pa.array(texts, pa.string()), TRAIN_BLOCK):
        starts, ends, text = units(data, offsets)
        distinct, sample, which = np.unique(span_hashes(LOWER_VALUES[data], starts, ends), return_index=True, return_inverse=True)
        pair = np.unique(text * len(distinct) + which)
        of_toxic = toxic[a + pair // max(len(distinct), 1)] == 1
        counts = [np.bincount(pair[of] % max(len(distinct), 1), minlength=len(distinct)) for of in (of_toxic, ~of_toxic)]
        starts, size = starts[sample], ends[sample] - starts[sample]
        first = np.cumsum(size) - size
        found.append((distinct, data[np.arange(size.sum()) + np.repeat(starts - first, size)], first + length, first + length + size, *counts))
        length += size.sum()
    hashes, data, starts, ends, bad, good = (np.concatenate(f) for f in zip(*found))
    distinct, sample, which = np.unique(hashes, return_index=True, return_inverse=True)
    bad, good = (np.bincount(which, n, len(distinct)) for n in (bad, good))
    return data, starts[sample], ends[sample], bad / max(toxic.sum(), 1), good / max((1 - toxic).sum(), 1)


def _word_machine(texts: list[str], toxic: np.ndarray) -> Model:
    """Train the SVM on the words of labelled texts, each text's distinct words once."""
    data, starts, ends, bad, good = _vocabulary(texts, toxic)
    typical = np.argsort(-(bad - good) * np.log((bad + 1e-3) / (good + 1e-3)) * np.sign(bad - good), kind="stable")
    marks = typical[:LANDMARKS]
    found = list(triples(data, starts[marks], ends[marks]))
    used = np.unique(np.concatenate([code for _, code, _ in found]))
    rows, norm = np.zeros((len(marks), len(used)), np.float32), np.zeros(len(marks))
    for word, code, weight in found:
        np.add.at(rows, (word, np.searchsorted(used, code)), weight)
        norm += np.bincount(word, minlength=len(marks)) * weight**2
    rows /= np.sqrt(np.maximum(norm, 1))[:, None]
    values, vectors = np.linalg.eigh(rows @ rows.T)
    held = values > 1e-4
    whiten = vectors[:, held] / np.sqrt(values[held])
    row_of = np.full(1 << 18, -1)
    row_of[used] = np.arange(len(used))
    directions = (rows.T @ whiten).T.astype(np.float32)
    x = np.empty((len(starts), len(directions)), np.float32)
    for i in range(0, len(starts), TRAIN_WORDS):
        part = x[i: i + TRAIN_WORDS]
        norm, met = np.zeros(len(part)), []
        for word, code, weight in triples(data, starts[i: i + TRAIN_WORDS], ends[i: i + TRAIN_WORDS]):
            norm += np.bincount(word, minlength=len(part)) * weight**2
            shared = row_of[code] >= 0
            met.append((word[shared], row_of[code[shared]], np.full(shared.sum(), weight, np.float32)))
        word, row, weight = (np.concatenate(m) for m in zip(*met))
        for j, direction in enumerate(directions):
            part[:, j] = np.bincount(word, direction[row] * weight, len(part)) / np.sqrt(np.maximum(norm, 1))
    # Every word counts as toxic and as clean by its share of the texts of either
    # class. Harmless words cancel out; the triples of insults do not.
    fitted = fit_svm(x, bad, good, RIDGE)
    weights = np.zeros(1 << 18, np.float32)
    weights[used] = rows.T @ whiten @ fitted[:-1]
    return Model(weights, float(fitted[-1]), np.zeros(0))


def train(docs: DataFrame, labels: DataFrame, most: int = TRAIN_DOCS) -> Model:
    """Fit on ``labels`` (``doc_id``, ``toxic``) of ``docs``: up to ``most`` of each class, chosen by a hash.

    An id labelled more than once counts as toxic if any label says so. Without
    labels of both classes every text scores the share of toxic labels, 0 if none.
    """
    known = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    shares = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    chosen = [known.where(F.col("toxic") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most) for c in (0, 1)]
    rows = (docs.select("doc_id", "text").where(F.char_length("text") <= TRAIN_CHARS)
            .join(F.broadcast(chosen[0].union(chosen[1])), "doc_id").collect())  # 2 * most rows
    rows = sorted(rows, key=lambda r: (r.doc_id, r.text))
    texts, toxic = [r.text for r in rows], np.array([r.toxic for r in rows], int)
    prior = shares.get(1, 0) / max(sum(shares.values()), 1)
    if min((toxic == 0).sum(), (toxic == 1).sum()) < 2:
        return Model(np.zeros(1 << 18, np.float32), 0.0, np.append(np.zeros(9), np.log((prior + 1e-9) / (1 - prior + 1e-9))))
    # The score is fitted on words that the machine of the other half has not seen.
    half = np.zeros(len(rows), int)
    for c in (0, 1):
        half[toxic == c] = np.arange((toxic == c).sum()) % 2
    pooled = np.zeros((len(rows), 9))
    for h in (0, 1):
        machine = _word_machine([t for t, k in zip(texts, half) if k != h], toxic[half != h])
        own = pa.array([t for t, k in zip(texts, half) if k == h], pa.string())
        pooled[half == h] = np.vstack([machine.pooled(data, offsets) for _, _, data, offsets in blocks(own, TRAIN_BLOCK)])
    weight = np.where(toxic == 1, prior / (toxic == 1).mean(), (1 - prior) / (toxic == 0).mean())
    model = _word_machine(texts, toxic)
    model.document = fit_logistic(pooled, toxic, weight, ridge=0.02)
    return model


def score(docs: DataFrame, model: Model, column: str = "score") -> DataFrame:
    """``docs`` with the toxicity of ``text`` from 0 to 1; null texts count as empty."""
    ship_package(docs.sparkSession)
    shipped = docs.sparkSession.sparkContext.broadcast(model)
    schema = T.StructType([*docs.schema.fields, T.StructField(column, T.DoubleType())])

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array(shipped.value.scores(batch.column(batch.schema.get_field_index("text"))))
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], [*batch.schema.names, column])

    return docs.mapInArrow(scored, schema)
