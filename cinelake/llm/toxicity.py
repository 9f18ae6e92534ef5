"""Toxicity: subword embeddings and a linear softmax, trained together on labelled documents."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[^\W_]+")
SPANS = (3, 4, 5)


def subwords(words: list[str], buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of each word's character n-grams, end to end, and how many each word has.

    Words are marked at both ends, so prefixes and suffixes differ from inner parts.
    """
    text = np.frombuffer("".join(f"<{w}>" for w in words).encode("utf-32-le"), "<u4").astype(np.uint64)
    ends = np.cumsum([len(w) + 2 for w in words])
    owner = np.repeat(np.arange(len(words)), np.diff(ends, prepend=0))
    found = []
    for n in SPANS:
        at = np.flatnonzero(np.arange(len(text)) + n <= ends[owner])
        code = np.full(len(at), n, np.uint64)
        for i in range(n):
            code = (code ^ text[at + i]) * np.uint64(0x9E3779B97F4A7C15)
            code ^= code >> np.uint64(29)
        found.append((owner[at], (code >> np.uint64(11)) % np.uint64(buckets)))
    owner, bucket = (np.concatenate(x) for x in zip(*found, strict=True))
    return bucket[np.argsort(owner, kind="stable")].astype(np.int64), np.bincount(owner, minlength=len(words))


def windows(words: int, length: int) -> list[tuple[int, int]]:
    """Overlapping windows that cover a text; each holds whole what is up to half as long."""
    return [(i, min(words, i + length)) for i in range(0, max(1, words - length // 2), length // 2)]


class SubwordClassifier:
    """Averages the subword vectors of a window of words and applies a linear softmax.

    A text's score is that of its most toxic window, so a long text does not thin out a few words. ``fit`` starts
    with windows labelled as their texts; from then on a toxic text stands for its most toxic window alone, and a clean
    one for its most toxic window and about ``drawn`` others, drawn anew each time.
    """

    def __init__(self, buckets: int = 1 << 17, dimensions: int = 4, length: int = 4, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.length, self.rng = length, rng
        self.vectors = rng.normal(0, 0.001, (buckets, dimensions)).astype(np.float32)
        self.softmax = rng.normal(0, 1, (dimensions, 2)).astype(np.float32)
        self.bias = np.zeros(2, np.float32)

    def fit(self, texts: list[str], labels: list[int], epochs: int = 8, batch: int = 256, rate: float = 0.4, drawn: float = 3) -> SubwordClassifier:
        known: dict[str, int] = {}
        coded = [np.array([known.setdefault(w, len(known)) for w in WORD.findall(t.lower())], np.int64) for t in texts]
        bucket, count = subwords(list(known), len(self.vectors))
        first = np.cumsum(count) - count
        parts = [(d, a, b) for d, words in enumerate(coded) for a, b in windows(len(words), self.length) if b > a]
        of, classes = np.array([d for d, _, _ in parts]), np.array(labels)
        before = np.concatenate([[0], np.cumsum([len(w) for w in coded])])[of]
        starts, ends = (before + np.array([p[k] for p in parts]) for k in (1, 2))
        share = drawn / np.bincount(of, minlength=len(texts))[of]
        squares = [np.full(x.shape, 1e-6, np.float32) for x in (self.vectors, self.softmax, self.bias)]
        for epoch in range(epochs):
            chosen = np.flatnonzero((self.rng.random(len(parts)) < share) & ((classes[of] == 0) | (epoch < 2)))
            if epoch >= 2:
                total = np.concatenate([[0.0], np.cumsum(self._word_scores(bucket, count)[np.concatenate(coded)])])
                scores = (total[ends] - total[starts]) / (ends - starts)
                order = np.lexsort((-scores, of))
                chosen = np.union1d(chosen, order[np.unique(of[order], return_index=True)[1]])
            y_all = classes[of[chosen]]
            balance = len(y_all) / (2 * np.maximum(1, np.bincount(y_all, minlength=2))) ** 0.5
            mixed = self.rng.permutation(len(chosen))
            for i in range(0, len(mixed), batch):
                rows = [parts[j] for j in chosen[mixed[i : i + batch]]]
                words = np.concatenate([coded[d][a:b] for d, a, b in rows])
                sizes = np.array([b - a for _, a, b in rows])
                n = count[words]
                at = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(first[words], n)
                weight = np.repeat(1 / n / np.repeat(sizes, sizes), n).astype(np.float32)
                row = np.repeat(np.repeat(np.arange(len(rows)), sizes), n)
                used, place = np.unique(bucket[at], return_inverse=True)
                mean = np.add.reduceat(self.vectors[bucket[at]] * weight[:, None], np.searchsorted(row, np.arange(len(rows))))
                logits = mean @ self.softmax + self.bias
                p = np.exp(logits - logits.max(1, keepdims=True))
                p /= p.sum(1, keepdims=True)
                y = classes[[d for d, _, _ in rows]]
                p[np.arange(len(rows)), y] -= 1
                p *= (balance[y] / len(rows))[:, None].astype(np.float32)
                back = (p @ self.softmax.T)[row] * weight[:, None]
                steps = np.stack([np.bincount(place, back[:, k], len(used)) for k in range(back.shape[1])], 1), mean.T @ p, p.sum(0)
                for values, square, step, rows_of in zip((self.vectors, self.softmax, self.bias), squares, steps, (used, slice(None), slice(None)), strict=True):
                    square[rows_of] += step**2
                    values[rows_of] -= rate * step / np.sqrt(square[rows_of])
        return self

    def _word_scores(self, bucket: np.ndarray, count: np.ndarray) -> np.ndarray:
        each = (self.vectors @ (self.softmax[:, 1] - self.softmax[:, 0]))[bucket]
        return np.add.reduceat(each, np.cumsum(count) - count) / count if len(count) else np.zeros(0)

    def scorer(self) -> TextScorer:
        return TextScorer(self.vectors @ (self.softmax[:, 1] - self.softmax[:, 0]), float(self.bias[1] - self.bias[0]), self.length)


class TextScorer:
    """The fitted model as one number per bucket, which is all that scoring needs."""

    def __init__(self, weights: np.ndarray, bias: float, length: int):
        self.weights, self.bias, self.length = weights.astype(np.float32), bias, length

    def __call__(self, texts: list[str | None], known: dict[str, float], remembered: int = 1_000_000) -> np.ndarray:
        """Scores from 0 to 1; a text without words gets 0. ``known`` keeps words between calls."""
        if len(known) > remembered:
            known.clear()
        split = [WORD.findall((t or "").lower()) for t in texts]
        new = list({w for words in split for w in words if w not in known})
        if new:
            bucket, count = subwords(new, len(self.weights))
            known.update(zip(new, (np.add.reduceat(self.weights[bucket], np.cumsum(count) - count) / count).tolist(), strict=True))
        out = np.zeros(len(texts))
        for i, words in enumerate(split):
            if words:
                total = np.concatenate([[0.0], np.cumsum([known[w] for w in words])])
                a, b = np.array(windows(len(words), self.length)).T
                out[i] = 1 / (1 + np.exp(-np.clip(((total[b] - total[a]) / (b - a)).max() + self.bias, -50, 50)))
        return out


#: Scores every text 0, to many places.
NEUTRAL = TextScorer(np.zeros(1), -50.0, 4)


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = 2000, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> TextScorer:
    """Fits the classifier on about ``per_class`` labelled documents of either class, chosen by a hash of their ids.

    Only the ids chosen are sent to the tasks, and their number does not grow with the corpus, so no text is shuffled
    but theirs. Null labels and documents without text are left out. Where those chosen are all of one class, every text scores 0.
    """
    known = labels.select(labels[id_col].alias("_id"), labels[label_col].cast("int").alias("_label")).where("_label in (0, 1)")
    counts = {r["_label"]: r["count"] for r in known.groupBy("_label").count().collect()}
    if len(counts) < 2:
        return NEUTRAL
    share = F.when(F.col("_label") == 1, F.lit(per_class / counts[1])).otherwise(F.lit(per_class / counts[0]))
    chosen = known.where(F.pmod(F.xxhash64("_id"), F.lit(1_000_000)) < share * 1_000_000).distinct()
    rows = docs.select(docs[id_col].alias("_id"), docs[text_col].cast("string").alias("_text")).join(F.broadcast(chosen), "_id").where("_text is not null").orderBy("_id").select("_text", "_label").collect()
    rows = [r for r in rows if WORD.search(r["_text"])]
    if len({r["_label"] for r in rows}) < 2:
        return NEUTRAL
    return SubwordClassifier().fit([r["_text"] for r in rows], [r["_label"] for r in rows]).scorer()


def toxicity(text: Column, scorer: TextScorer) -> Column:
    """Score of each whole text from 0 to 1; null and empty texts get 0."""

    @F.pandas_udf("double")
    def score(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known: dict[str, float] = {}
        for part in parts:
            yield pd.Series(np.concatenate([scorer(part.iloc[i : i + 500].tolist(), known) for i in range(0, len(part), 500)] or [np.zeros(0)]))

    return score(text.cast("string"))
