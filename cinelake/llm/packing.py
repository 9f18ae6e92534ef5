"""Packing: documents cut and combined into training sequences of one length with little padding."""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from cinelake.llm.tokens import text_encoder, tokenizer_definition

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
_ARROW = pa.schema([(n, pa.binary() if n == "ids" else pa.int64()) for n in (c.split()[0] for c in PIECES.split(", "))])


def near_equal_windows(sizes: list[int], windows: int) -> np.ndarray:
    """Window number of each size, by Karmarkar-Karp multiway differencing.

    Each partial partition holds one sum per window. The two with the widest spread between their sums are
    merged largest against smallest, so that their imbalances cancel, until one is left.
    """
    heap, merges = [], []
    for i, size in enumerate(sizes):
        sums = np.zeros(windows, np.int64)
        sums[0] = size
        heap.append((-int(size), i, sums))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, a, x = heapq.heappop(heap)
        _, b, y = heapq.heappop(heap)
        both = x + y[::-1]
        order = np.argsort(-both, kind="stable")
        merges.append((a, b, order))
        both = both[order]
        both -= both[-1]
        heapq.heappush(heap, (-int(both[0]), len(sizes) + len(merges) - 1, both))
    labels = {len(sizes) + len(merges) - 1: np.arange(windows)}
    for k in range(len(merges) - 1, -1, -1):
        a, b, order = merges[k]
        merged = np.empty(windows, np.int64)
        merged[order] = labels.pop(len(sizes) + k)
        labels[a], labels[b] = merged, merged[::-1]
    return np.array([labels[i][0] for i in range(len(sizes))], np.int64)


def fill_windows(sizes: list[int], capacity: int) -> np.ndarray:
    """``near_equal_windows`` with the fewest windows that hold all sizes; one more is added whenever one overflows."""
    windows = max(1, -(-sum(sizes) // capacity))
    while True:
        chosen = near_equal_windows(sizes, windows)
        if np.bincount(chosen, weights=sizes).max() <= capacity:
            return chosen
        windows += 1


def pack_documents(
    docs: DataFrame, tokenizer: str | None = None, length: int = 1024, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text", piece: int = 256, group: int = 2048
) -> DataFrame:
    """Pieces of all documents, placed in sequences of at most ``length`` tokens.

    A document's ids are its text's and then ``end_id``. Whole sequences are cut off first; what remains is cut
    into pieces of at most ``piece`` tokens, and ``group`` such pieces at a time share near-equal windows. A
    task needs only its own rows, so nothing is shuffled, and holds one group and one batch in memory.

    Returns ``doc_id, start, length, ids`` (little-endian unsigned 32-bit), ``doc_tokens, sequence_id, offset``;
    the pieces of a sequence lie at its offsets without gaps. A null or empty text is one end id. Null and
    repeated document ids are packed like others. Other columns are ignored; an empty table gives no rows.
    """
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer_definition(tokenizer))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = text_encoder(definition.value), np.array([end_id], "<u4").tobytes()
        sequence = TaskContext.get().partitionId() << 33
        rows: list[tuple] = []
        waiting: list[tuple] = []

        def batch() -> pa.RecordBatch:
            out = pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), _ARROW, strict=True)], schema=_ARROW)
            rows.clear()
            return out

        def place() -> int:
            chosen = fill_windows([x[2] for x in waiting], length)
            filled = np.zeros(chosen.max() + 1, np.int64)
            for x, w in zip(waiting, chosen.tolist(), strict=True):
                rows.append((*x, sequence + w, int(filled[w])))
                filled[w] += x[2]
            waiting.clear()
            return len(filled)

        for part in batches:
            for doc, text in zip(part.column(0).to_pylist(), part.column(1), strict=True):
                ids = encode(text.as_py() or "") + end
                total, at = len(ids) // 4, 0
                while at < total:
                    n = length if total - at >= length else min(piece, total - at)
                    cut = (doc, at, n, ids[4 * at : 4 * (at + n)], total)
                    if n == length:
                        rows.append((*cut, sequence, 0))
                        sequence += 1
                    else:
                        waiting.append(cut)
                    at += n
                if len(waiting) >= group:
                    sequence += place()
                if len(rows) >= 2 * group:
                    yield batch()
        if waiting:
            place()
        if rows:
            yield batch()

    return docs.select(docs[id_col].cast("long"), docs[text_col].cast("string")).mapInArrow(pack, PIECES)
