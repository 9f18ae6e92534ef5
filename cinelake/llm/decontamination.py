"""Benchmark decontamination: BM25 over test items with block-max bounds, then overlap of question and answer."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[^\W_]+")
SENTENCE_END = re.compile(r"[.!?]\s+(?=\S)")
MATCH = 5
K1, B = 1.2, 0.75


def question_length(text: str) -> int:
    """Words of an item before its answer, which is its last sentence; of a single sentence, its second half."""
    ends = [m.end() for m in SENTENCE_END.finditer(text)]
    n = len(WORD.findall(text))
    before = len(WORD.findall(text[: ends[-1]])) if ends else n // 2
    return before if 0 < before < n else n // 2


class ItemIndex:
    """Inverted BM25 index of test items, in blocks with the largest weight of each word in each.

    Weights are divided by an item's score for its own text, so 1 means that a passage holds all its words.
    """

    def __init__(self, items: list[tuple[int, str]], weight: dict[str, float], mean: float, block: int = 4):
        self.items = [(i, words, question_length(text)) for i, text in items if (words := WORD.findall(text.lower()))]
        self.block = block
        self.window = max((len(w) for _, w, _ in self.items), default=1)
        self.terms = {w: k for k, w in enumerate(sorted({w for _, words, _ in self.items for w in words}))}
        size = -(-len(self.items) // block) * block
        self.weights = np.zeros((len(self.terms), size), np.float32)
        for i, (_, words, _) in enumerate(self.items):
            for w in set(words):
                n = words.count(w)
                self.weights[self.terms[w], i] = weight[w] * n * (K1 + 1) / (n + K1 * (1 - B + B * len(words) / mean))
            self.weights[:, i] /= self.weights[:, i].sum()
        self.bounds = self.weights.reshape(len(self.terms), -1, block).max(2)

    def passages(self, texts: list[list[str]], least: float) -> Iterator[tuple[int, int, int, float]]:
        """``text, first word, item, score`` of every passage and item that score ``least`` or more.

        Passages are two windows long and begin at every window, so each holds whole any item that starts in its
        first half. Items of a block are scored only where the block's bound reaches ``least``.
        """
        sizes = np.array([len(words) for words in texts])
        if not sizes.sum():
            return
        chunks = -(-sizes // self.window) + 1
        first_chunk = np.cumsum(chunks) - chunks
        term = np.fromiter(map(self.terms.get, chain.from_iterable(texts), repeat(-1)), np.int64, sizes.sum())
        place = np.flatnonzero(term >= 0)
        term, ends = term[place], np.cumsum(sizes)
        text = np.searchsorted(ends, place, "right")
        at = place - (ends - sizes)[text]
        chunk = first_chunk[text] + at // self.window
        # A word counts once a passage: chunk c belongs to the passages that begin at c - 1 and at c.
        key = np.concatenate([chunk, np.maximum(chunk - 1, first_chunk[text])]) * len(self.terms) + np.concatenate([term, term])
        passage, term = np.divmod(np.unique(key), len(self.terms))
        starts = np.flatnonzero(np.diff(passage, prepend=-1))
        if not len(starts):
            return
        bound = np.add.reduceat(self.bounds[term], starts)
        ends = np.append(starts[1:], len(term))
        for p, block in zip(*np.nonzero(bound >= least - 1e-6), strict=True):
            inside = slice(block * self.block, (block + 1) * self.block)
            scores = self.weights[term[starts[p] : ends[p]], inside].sum(0)
            t = int(np.searchsorted(first_chunk, passage[starts[p]], "right")) - 1
            for i in np.flatnonzero(scores >= least - 1e-6):
                yield t, int(passage[starts[p]] - first_chunk[t]) * self.window, inside.start + int(i), float(scores[i])

    def overlap(self, item: int, passage: list[str]) -> tuple[float, float]:
        """Shares of the item's question and answer that lie in runs of five words which the passage holds too."""
        _, words, question = self.items[item]
        n = min(MATCH, len(words))
        held = {tuple(passage[i : i + n]) for i in range(len(passage) - n + 1)}
        covered = np.zeros(len(words), bool)
        for i in range(len(words) - n + 1):
            if tuple(words[i : i + n]) in held:
                covered[i : i + n] = True
        return float(covered[:question].mean()) if question else 1.0, float(covered[question:].mean())


def build_indexes(items: DataFrame, id_col: str = "item_id", text_col: str = "text", shard: int = 256) -> list[ItemIndex]:
    """Indexes of all items, ``shard`` of them in each, with document frequencies over all.

    Test sets are small next to a corpus. They are read one shard at a time, and a shard's index has a fixed size.
    """
    rows = items.select(items[id_col].cast("long").alias("id"), items[text_col].cast("string").alias("text")).where("id is not null and trim(text) != ''").orderBy("id").toLocalIterator()
    texts = [(r["id"], r["text"]) for r in rows]
    split = [WORD.findall(t.lower()) for _, t in texts]
    counts: dict[str, int] = {}
    for words in split:
        for w in set(words):
            counts[w] = counts.get(w, 0) + 1
    weight = {w: float(np.log(1 + (len(texts) - n + 0.5) / (n + 0.5))) for w, n in counts.items()}
    mean = sum(map(len, split)) / max(1, len(split)) or 1.0
    return [ItemIndex(texts[i : i + shard], weight, mean) for i in range(0, len(texts), shard)]


LEAKS = "array<struct<item_id:bigint,score:double,question_overlap:double,answer_overlap:double,first_word:bigint>>"


def leaked_items(text: Column, indexes: list[ItemIndex], least_score: float = 0.5, least_question: float = 0.8, least_answer: float = 0.5) -> Column:
    """The test items that each whole text holds, with their best passage; an empty list for null and empty texts.

    Every passage is looked up. Those that score ``least_score`` or more are compared word by word, and count if both
    the question and the answer overlap. Items without words are never found.
    """

    @F.pandas_udf(LEAKS)
    def find(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in parts:
            out: list[list[dict]] = []
            for i in range(0, len(part), 200):
                words = [WORD.findall((t or "").lower()) for t in part.iloc[i : i + 200]]
                best: list[dict[int, dict]] = [{} for _ in words]
                for index in indexes:
                    for t, first, item, score in index.passages(words, least_score):
                        question, answer = index.overlap(item, words[t][first : first + 2 * index.window])
                        name = index.items[item][0]
                        if question >= least_question and answer >= least_answer and score > best[t].get(name, {"score": -1.0})["score"]:
                            best[t][name] = {"item_id": name, "score": min(1.0, score), "question_overlap": question, "answer_overlap": answer, "first_word": first}
                out += [[x[k] for k in sorted(x)] for x in best]
            yield pd.Series(out, index=part.index, dtype=object)

    return find(text.cast("string"))
