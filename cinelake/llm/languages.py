"""Language identification by error-correcting output codes over character n-grams.

Every language gets a codeword. One binary classifier for each bit tells the languages with a one there from those with
a zero, by how often n-grams occur in a text. A text gets the language whose codeword its bits contradict least; each
bit weighs as much as its classifier was right about that language. Close calls are flagged.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Label of texts without a letter, and of all texts where no language was learned.
UNKNOWN = "und"
#: N-grams of one to this many characters.
LONGEST = 3


@cache
def letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.array([chr(i).isalpha() for i in range(0x110000)])


def ngram_counts(texts: list[str | None], buckets: int, piece: int = 1 << 18) -> np.ndarray:
    """How often hashed n-grams occur in each whole text, one row a text.

    Case is ignored, and all that lies between two words counts as one blank. Long texts are read in pieces, so memory
    does not grow with them; each piece starts and ends with a blank.
    """
    counts = np.zeros((len(texts), buckets), np.float32)
    for row, text in enumerate(texts):
        text = text or ""
        for start in range(0, len(text), piece):
            part = f" {text[start : start + piece].lower()} "
            codes = np.frombuffer(part.encode("utf-32-le", "surrogatepass"), "<u4")
            codes = np.where(letters()[codes], codes, 32).astype(np.uint32)
            codes = codes[np.concatenate([[True], (codes[1:] != 32) | (codes[:-1] != 32)])]
            gram = np.zeros(len(codes), np.uint32)
            for n in range(1, LONGEST + 1):
                gram = gram[1:] if n > 1 else gram
                gram = (gram ^ codes[: len(gram)]) * np.uint32(0x9E3779B1)
                gram ^= gram >> np.uint32(15)
                counts[row] += np.bincount((gram + np.uint32(n * 7919)) % np.uint32(buckets), minlength=buckets)
    return counts


def has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def features(counts: np.ndarray) -> np.ndarray:
    """Square roots of shares: rare n-grams still count, and a text's length does not matter."""
    return np.sqrt(counts / np.maximum(1, counts.sum(1, keepdims=True)))


def codewords(languages: int, seed: int = 5) -> np.ndarray:
    """One row of ones and minus ones a language. Up to five languages get every possible split; more get the random
    balanced splits, of 500 draws, whose closest rows differ most."""
    if languages <= 5:
        splits = np.arange(1, 1 << max(0, languages - 1))
        return 1 - 2 * ((splits[None, :] >> np.arange(languages)[:, None]) & 1)
    rng = np.random.default_rng(seed)
    half = np.where(np.arange(languages) % 2, 1, -1)
    bits = 10 + 5 * int(np.ceil(np.log2(languages)))
    best, apart = None, -1
    for _ in range(500):
        drawn = np.stack([rng.permutation(half) for _ in range(bits)], 1)
        closeness = drawn @ drawn.T - 2 * bits * np.eye(languages, dtype=int)
        if (bits - closeness.max()) // 2 > apart:
            best, apart = drawn, (bits - closeness.max()) // 2
    return best


class LanguageCodes:
    """Binary classifiers, codewords and the weight of each bit for each language."""

    def __init__(self, names: list[str], buckets: int):
        self.names, self.buckets, self.codes = names, buckets, codewords(len(names))
        self.weights = np.zeros((buckets, self.codes.shape[1]), np.float32)
        self.bias = np.zeros(self.codes.shape[1], np.float32)
        self.trust = np.ones(self.codes.shape)

    def fit(self, x: np.ndarray, language: np.ndarray, steps: int = 100, rate: float = 20.0) -> LanguageCodes:
        """Logistic regression of all bits at once; every language weighs the same, whatever its number of rows."""
        y = self.codes[language].astype(np.float32)
        share = (1 / np.bincount(language, minlength=len(self.names))[language] / len(self.names))[:, None].astype(np.float32)
        speed = [np.zeros_like(self.weights), np.zeros_like(self.bias)]
        for _ in range(steps):
            wrong = -y * share / (1 + np.exp(np.clip(y * self.margins(x), -30, 30)))
            for values, moving, slope in zip((self.weights, self.bias), speed, (x.T @ wrong, wrong.sum(0)), strict=True):
                moving *= 0.9
                moving -= rate * slope
                values += moving
        right = (y * self.margins(x) > 0).astype(np.float64)
        self.trust = np.stack([right[language == k].mean(0) for k in range(len(self.names))])
        self.trust /= np.maximum(1e-9, self.trust.mean(1, keepdims=True)) if len(self.names) > 1 else 1
        return self

    def margins(self, x: np.ndarray) -> np.ndarray:
        return x @ self.weights + self.bias

    def decode(self, x: np.ndarray) -> np.ndarray:
        """Shares of belief in each language, by the weighted logistic loss of each codeword."""
        losses = np.logaddexp(0, -self.codes[None] * self.margins(x)[:, None, :])
        belief = np.exp(-(losses * self.trust).sum(2) + (losses * self.trust).sum(2).min(1, keepdims=True))
        return belief / belief.sum(1, keepdims=True)


def fit_languages(docs: DataFrame, sample: int = 4000, buckets: int = 4096, text_col: str = "text", language_col: str = "lang", id_col: str = "doc_id") -> LanguageCodes | None:
    """Learns from about ``sample`` texts, as many of each language as there are, chosen by a hash of their ids.

    Only their n-gram counts reach the driver: ``sample`` times ``buckets`` numbers at most. Rows without a language, or
    without a letter in the text, teach nothing. Without any other row there is no model.
    """
    known = docs.select(docs[text_col].cast("string").alias("text"), docs[language_col].cast("string").alias("language"), F.xxhash64(docs[id_col]).alias("draw"))
    known = known.where(F.col("language").isNotNull() & F.col("text").rlike(r"\p{L}"))
    rows = {r["language"]: r["count"] for r in known.groupBy("language").count().collect()}
    if not rows:
        return None
    share = F.create_map(*[F.lit(v) for name, n in rows.items() for v in (name, sample / len(rows) / n)])
    chosen = known.where(F.pmod("draw", F.lit(1_000_000)) < share[F.col("language")] * 1_000_000)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i in range(0, len(batch), 256):
                part = batch.iloc[i : i + 256]
                yield pd.DataFrame({"language": part["language"], "counts": [c.tobytes() for c in ngram_counts(part["text"].tolist(), buckets)]})

    found = chosen.select("language", "text").mapInPandas(count, "language string, counts binary").toPandas()
    if not len(found):
        return None
    names = sorted(set(found["language"]))
    found = found.sort_values(["language", "counts"])
    x = features(np.frombuffer(b"".join(found["counts"]), np.float32).reshape(len(found), -1))
    return LanguageCodes(names, buckets).fit(x, np.searchsorted(names, found["language"]))


def language(text: Column, model: LanguageCodes | None, apart: float = 0.2) -> Column:
    """``language``, ``score`` from 0 to 1 and ``ambiguous`` of each whole text.

    The score is the share of belief in the language named. A text is ambiguous if the next language comes within
    ``apart`` of it. Null and empty texts, and those without a letter, are ``und`` with a score of 0.
    """

    @F.pandas_udf("language string, score double, ambiguous boolean")
    def name(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for part in parts:
            found = pd.DataFrame({"language": UNKNOWN, "score": 0.0, "ambiguous": False}, index=range(len(part)))
            texts = part.tolist()
            rows = np.array([i for i, t in enumerate(texts) if model and has_letter(t)], np.int64)
            for at in np.array_split(rows, -(-len(rows) // 256)) if len(rows) else []:
                belief = model.decode(features(ngram_counts([texts[i] for i in at], model.buckets)))
                best = belief.argmax(1)
                top = np.sort(np.pad(belief, ((0, 0), (1, 0))), axis=1)
                found.loc[at, "language"] = np.array(model.names, object)[best]
                found.loc[at, "score"] = top[:, -1]
                found.loc[at, "ambiguous"] = top[:, -1] - top[:, -2] < apart
            yield found

    return name(text.cast("string"))
