"""Toxicity classifier: subword-bag embeddings averaged into a linear softmax.

Every word is the mean of its hashed character n-gram vectors, a passage is the mean of
its words, and a document is as toxic as its most toxic passage. Embeddings and softmax
are trained together. A misspelling shares most n-grams with the word it stands for, so
it scores alike without having been seen.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depthbook.llm.labelled import held_out, training_texts
from depthbook.llm.quality import sigmoid

TOXIC_FROM = 0.5
MAX_TRAINING_ROWS = 10_000
MAX_TRAINING_CHARS = 20_000
PASSAGE_WORDS = 8
BUCKET_BITS = 18
BUCKETS = 1 << BUCKET_BITS
HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
DIMENSIONS = 16
REMEMBERED_WORDS = 300_000
TEXTS_AT_ONCE = 200
WORDS_AT_ONCE = 20_000
WORD = re.compile(r"\w+")


def subwords(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of every word and of its n-grams of 3 to 5 characters, ends marked.

    Returns the buckets word by word, and how many each word has.
    """
    marked = [f"<{w}>" for w in words]
    chars = np.frombuffer("".join(marked).encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    lengths = np.fromiter(map(len, marked), int, len(marked))
    word = np.repeat(np.arange(len(marked)), lengths)
    begin = np.cumsum(lengths) - lengths
    left = lengths[word] - (np.arange(len(chars)) - begin[word])
    powers = np.cumprod(np.full(int(lengths.max(initial=1)), HASH_BASE, np.uint64))
    hashes, owners = [np.add.reduceat(chars * powers[lengths[word] - left], begin)], [np.arange(len(marked))]
    rolling = chars
    for n in (2, 3, 4, 5):
        rolling = rolling[:-1] * HASH_BASE + chars[n - 1 :]
        if n > 2:
            whole = np.flatnonzero(left[: len(rolling)] >= n)
            hashes.append(rolling[whole] + np.uint64(n))
            owners.append(word[whole])
    owner = np.concatenate(owners)
    mixed = np.concatenate(hashes) * HASH_BASE
    bucket = ((mixed ^ (mixed >> np.uint64(29))) * HASH_BASE >> np.uint64(64 - BUCKET_BITS)).astype(int)
    return bucket[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(marked))


def passage_means(word_scores: np.ndarray) -> np.ndarray:
    """Mean score of every run of PASSAGE_WORDS words (of all words, if fewer)."""
    if len(word_scores) <= PASSAGE_WORDS:
        return word_scores.mean(keepdims=True)
    total = np.concatenate([[0.0], np.cumsum(word_scores)])
    return (total[PASSAGE_WORDS:] - total[:-PASSAGE_WORDS]) / PASSAGE_WORDS


@dataclass(frozen=True)
class SubwordSoftmax:
    """What scoring needs of the trained model: a logit per subword bucket and a bias.

    The softmax is linear, so averaging vectors and then applying it equals averaging
    each bucket's own logit.
    """

    logits: np.ndarray
    bias: float

    def word_scores(self, words: list[str]) -> np.ndarray:
        if not words:
            return np.zeros(0)
        buckets, sizes = subwords(words)
        return np.add.reduceat(self.logits[buckets], np.cumsum(sizes) - sizes) / sizes

    def score(self, texts: list[str | None], known: dict[str, float]) -> list[float]:
        """Probability that each text is toxic; ``known`` remembers the scores of words."""
        split = [WORD.findall((t or "").lower()) for t in texts]
        new = list(set().union(*split).difference(known))
        known.update(zip(new, self.word_scores(new).tolist()))
        lookup = known.__getitem__
        tops = [passage_means(np.fromiter(map(lookup, w), float, len(w))).max() if w else 0.0 for w in split]
        return sigmoid(self.bias + np.array(tops, dtype=float)).tolist()


def fit_softmax(texts: list[str], y: np.ndarray, epochs: int = 12, rate: float = 0.5, seed: int = 7) -> SubwordSoftmax:
    """Train embeddings and softmax on labelled texts.

    Only whole texts are labelled. The first epoch takes passages of both kinds of
    text at random: what is typical of toxic texts gains weight, all else cancels out.
    Later ones take each text's most toxic passage by the model so far, and random
    passages of clean texts. Without texts of both labels every score is near 0.
    """
    rng = np.random.default_rng(seed)
    vocabulary: dict[str, int] = {}
    documents = [np.array([vocabulary.setdefault(w, len(vocabulary)) for w in WORD.findall(t.lower())], np.int32) for t in texts]
    used = [i for i, d in enumerate(documents) if len(d)]
    toxic, clean = [i for i in used if y[i]], [i for i in used if not y[i]]
    if not toxic or not clean:
        return SubwordSoftmax(np.zeros(BUCKETS), -5.0)
    words = list(vocabulary)
    parts = [subwords(words[k : k + WORDS_AT_ONCE]) for k in range(0, len(words), WORDS_AT_ONCE)]
    flat, sizes = np.concatenate([b.astype(np.int32) for b, _ in parts]), np.concatenate([n for _, n in parts])
    begin = np.cumsum(sizes) - sizes
    del words, vocabulary, parts, texts

    vectors = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS))
    softmax = rng.normal(0, 0.1, (2, DIMENSIONS))
    bias, moved, moved_softmax = 0.0, np.full(BUCKETS, 1e-6), 1e-6

    def passage(document: np.ndarray, at: int) -> np.ndarray:
        return document[at : at + PASSAGE_WORDS]

    def anywhere(i: int) -> np.ndarray:
        return passage(documents[i], int(rng.integers(max(1, len(documents[i]) - PASSAGE_WORDS + 1))))

    for epoch in range(epochs):
        if epoch == 0:
            chosen = [(anywhere(i), 1.0) for i in rng.choice(toxic, 40_000)] + [(anywhere(i), 0.0) for i in rng.choice(clean, 40_000)]
        else:
            per_bucket = (vectors @ (softmax[1] - softmax[0])).astype(np.float32)
            per_word = np.add.reduceat(per_bucket[flat], begin) / sizes
            top = {i: passage(documents[i], int(passage_means(per_word[documents[i]]).argmax())) for i in used}
            chosen = [(top[i], 1.0) for i in toxic for _ in range(4)] + [(p, 0.0) for i in clean for p in (top[i], anywhere(i))]
        rng.shuffle(chosen)
        for k in range(0, len(chosen), 1000):
            part = chosen[k : k + 1000]
            label = np.array([t for _, t in part])
            words = np.concatenate([p for p, _ in part])
            lengths = np.array([len(p) for p, _ in part])
            owner = np.repeat(np.arange(len(part)), lengths)
            n = sizes[words]
            inside = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            bucket = flat[np.repeat(begin[words], n) + inside]
            weight = np.repeat(1 / (n * lengths[owner]), n)
            passages = np.repeat(owner, n)
            direction = softmax[1] - softmax[0]
            logit = np.bincount(passages, weight * (vectors @ direction)[bucket], len(part)) + bias
            error = sigmoid(logit) - label
            # The loss pulls every vector of a passage along one direction, by its share.
            pull = np.bincount(bucket, weight * error[passages], BUCKETS)
            touched = np.flatnonzero(pull)
            share = pull[touched]
            towards = share @ vectors[touched] / len(part)
            moved[touched] += share**2
            vectors[touched] -= rate * (share / np.sqrt(moved[touched]))[:, None] * direction
            moved_softmax += float(towards @ towards)
            step = 0.1 * towards / np.sqrt(moved_softmax)
            softmax += np.array([step, -step])
            bias -= rate * error.mean()
    return SubwordSoftmax(vectors @ (softmax[1] - softmax[0]), float(bias))


def train(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS, max_chars: int = MAX_TRAINING_CHARS) -> SubwordSoftmax:
    """Fit the model on at most ``max_rows`` labelled texts of at most ``max_chars`` characters."""
    sample = training_texts(docs, labels, "toxic", max_rows).filter(F.length("text") <= max_chars)
    rows = sample.orderBy(F.xxhash64("doc_id"), "doc_id", F.xxhash64("text")).limit(max_rows).collect()
    return fit_softmax([r.text for r in rows], np.array([r.label for r in rows]))


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` for every row of ``docs``.

    Null and empty texts get the score of a text without words. Repeated rows are
    scored each. Other columns are ignored.
    """
    model = train(docs, labels)

    @F.pandas_udf("double")
    def toxicity(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known: dict[str, float] = {}
        for texts in batches:
            scores: list[float] = []
            for k in range(0, len(texts), TEXTS_AT_ONCE):
                if len(known) > REMEMBERED_WORDS:
                    known.clear()
                scores += model.score(texts.iloc[k : k + TEXTS_AT_ONCE].tolist(), known)
            yield pd.Series(scores, dtype=float)

    scored = docs.select("doc_id", toxicity.asNondeterministic()("text").alias("score"))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))
