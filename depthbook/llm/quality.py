"""Quality classifier: histogram gradient-boosted trees over document statistics."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from depthbook.llm.labelled import held_out, training_texts

ACCEPT_FROM = 0.3
MAX_TRAINING_ROWS = 20_000
SPACES = [9, 10, 11, 12, 13, 32]
SENTENCE_MARKS = [ord(c) for c in ".,;:'-"]
SYMBOLS = [b for b in range(33, 127) if not chr(b).isalnum() and b not in SENTENCE_MARKS]


def document_statistics(texts: list[str | None]) -> np.ndarray:
    """One row of statistics per text: case, symbols, repetition, word and line lengths.

    A null text counts as empty. Nothing but the text itself is looked at.
    """
    bytes_seen = np.zeros((len(texts), 256))
    counts = np.zeros((len(texts), 5))
    for i, text in enumerate(texts):
        if not text:
            continue
        bytes_seen[i] = np.bincount(np.frombuffer(text.encode("utf-8", "replace"), np.uint8), minlength=256)
        words, lines = text.split(), text.split("\n")
        counts[i] = len(words), len(set(words)), sum(map(eq, words, words[1:])), len(lines), len(set(lines))
    words, distinct, repeats, lines, distinct_lines = counts.T
    size = bytes_seen.sum(1)
    upper, lower = bytes_seen[:, 65:91].sum(1), bytes_seen[:, 97:123].sum(1)
    share = bytes_seen / np.maximum(size, 1)[:, None]
    per_word = np.maximum(words, 1)
    return np.column_stack([
        np.log1p(words),
        (size - bytes_seen[:, SPACES].sum(1)) / per_word,
        distinct / per_word,
        distinct / np.sqrt(per_word),
        repeats / per_word,
        distinct_lines / np.maximum(lines, 1),
        words / np.maximum(lines, 1),
        upper / np.maximum(upper + lower, 1),
        share[:, 48:58].sum(1),
        share[:, SENTENCE_MARKS].sum(1),
        bytes_seen[:, SYMBOLS].sum(1) / per_word,
        bytes_seen[:, SYMBOLS].max(1) / per_word,
        share[:, 128:].sum(1),
        -(share * np.log(np.where(share > 0, share, 1))).sum(1),
    ])


def sigmoid(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


@dataclass(frozen=True)
class BoostedTrees:
    """Trees of equal depth laid out in arrays; the children of node i are 2i+1 and 2i+2."""

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row, all rows and trees moving down together."""
        rows, trees = np.arange(len(x))[:, None], np.arange(len(self.feature))
        inner = self.feature.shape[1]
        node = np.zeros((len(x), len(trees)), dtype=np.int64)
        while len(trees) and len(x) and node[0, 0] < inner:
            right = x[rows, self.feature[trees, node]] > self.threshold[trees, node]
            node = 2 * node + 1 + right
        return sigmoid(self.base + self.leaf[trees, node - inner].sum(1))


def fit_trees(
    x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 4, bins: int = 64, rate: float = 0.2, ridge: float = 5.0
) -> BoostedTrees:
    """Boost ``trees`` trees on the logistic loss, splitting on histograms of binned features.

    Without rows of both labels the model is a constant: the share of label 1, or 0.5
    without any rows.
    """
    prior = (y.sum() + 1) / (len(y) + 2)
    base = float(np.log(prior / (1 - prior)))
    inner, leaves = 2**depth - 1, 2**depth
    if len(np.unique(y)) < 2:
        return BoostedTrees(base, np.zeros((0, inner), int), np.zeros((0, inner)), np.zeros((0, leaves)))
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in x.T]
    binned = np.column_stack([np.searchsorted(e, column) for e, column in zip(edges, x.T)])
    feature, threshold = np.zeros((trees, inner), int), np.full((trees, inner), np.inf)
    leaf = np.zeros((trees, leaves))
    margin = np.full(len(y), base)
    for t in range(trees):
        p = sigmoid(margin)
        slope, bend = p - y, p * (1 - p)
        node = np.zeros(len(y), int)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            best = np.full(width, 1e-6)
            for f, e in enumerate(edges):
                cell = (node - first) * bins + binned[:, f]
                g = np.bincount(cell, slope, width * bins).reshape(width, bins).cumsum(1)
                h = np.bincount(cell, bend, width * bins).reshape(width, bins).cumsum(1)
                g_all, h_all = g[:, -1:], h[:, -1:]
                gain = g**2 / (h + ridge) + (g_all - g) ** 2 / (h_all - h + ridge) - g_all**2 / (h_all + ridge)
                gain = gain[:, : len(e)]
                if not gain.size:
                    continue
                at = gain.argmax(1)
                better = gain[np.arange(width), at] > best
                best = np.where(better, gain[np.arange(width), at], best)
                nodes = first + np.flatnonzero(better)
                feature[t, nodes], threshold[t, nodes] = f, e[at[better]]
            node = 2 * node + 1 + (x[np.arange(len(y)), feature[t, node]] > threshold[t, node])
        g, h = np.bincount(node - inner, slope, leaves), np.bincount(node - inner, bend, leaves)
        leaf[t] = -rate * g / (h + ridge)
        margin += leaf[t, node - inner]
    return BoostedTrees(base, feature, threshold, leaf)


def train(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> BoostedTrees:
    """Fit the trees on the statistics of at most ``max_rows`` labelled documents.

    The statistics are worked out on the executors; a few numbers per document reach
    the driver.
    """

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def statistics(text: pd.Series) -> pd.Series:
        return pd.Series(list(document_statistics(text.tolist())))

    sample = training_texts(docs, labels, "quality", max_rows)
    rows = sample.select("doc_id", "label", statistics("text").alias("x")).orderBy(F.xxhash64("doc_id"), "doc_id", "x").limit(max_rows).collect()
    x = np.array([r.x for r in rows]) if rows else document_statistics([])
    return fit_trees(x, np.array([r.label for r in rows], dtype=float))


def quality_score(model: BoostedTrees, text: Column) -> Column:
    """Score of a text between 0 and 1; higher means that label 1 is likelier."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(model.score(document_statistics(texts.tolist())))

    return score.asNondeterministic()(text)


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` for every row of ``docs``.

    Null and empty texts are scored as texts without words. Repeated rows are scored
    each. An empty ``labels`` gives every document 0.5. Other columns are ignored.
    """
    model = train(docs, labels)
    scored = docs.select("doc_id", quality_score(model, F.col("text")).alias("score"))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= ACCEPT_FROM).cast("int").alias("predicted"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the classifier accepts, all columns unchanged."""
    model = train(docs, labels)
    rows = docs.select(F.struct("*").alias("row"), quality_score(model, docs["text"]).alias("score"))
    return rows.filter(F.col("score") >= ACCEPT_FROM).select("row.*")
