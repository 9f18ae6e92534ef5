"""Hard negatives for contrastive training, by rotated one-bit codes with exact error bounds.

A vector is spread over many coordinates by a fixed rotation and reduced to their signs. Stored beside the code are the
factor that brings the code vector closest to the vector, and the length of what then remains. The inner product of code
and anchor is counted bit by bit; the remainder adds at most its length times that of the anchor, by Cauchy and Schwarz.
So each estimate comes with an interval that surely holds the true score. Only rows whose interval reaches the scores
still sought are scored from the integer vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.llm.common import stored

ROWS = "vec_id long, label string, vector array<long>, code binary, factor double, rest double"
#: Signs of a code for each coordinate of the vector, and bits to which an anchor's coordinates are rounded.
SPREAD, PLANES = 8, 6
#: Relative room for rounding errors of floating-point sums.
ROUNDING = 1e-9


@cache
def frame(size: int) -> np.ndarray:
    """The same rotation in every task, with orthonormal columns: ``size`` coordinates become at least 8 times as many."""
    wide = -(-size * SPREAD // 64) * 64
    return np.linalg.qr(np.random.default_rng(size).normal(size=(wide, size)))[0]


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes as 64-bit words, factors, and lengths of the remainders."""
    turn = frame(vectors.shape[1])
    signs = np.where(vectors @ turn.T > 0, 1.0, -1.0)
    back = signs @ turn
    factor = (vectors * back).sum(1) / np.maximum((back**2).sum(1), 1e-300)
    rest = np.linalg.norm(vectors - factor[:, None] * back, axis=1)
    return np.packbits(signs > 0, axis=1).view(np.uint64), factor, rest


class Anchors:
    """Anchors of one vector length: integer vectors, and rotated coordinates cut into planes of bits."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        turned = vectors @ frame(vectors.shape[1]).T
        self.low = turned.min(1)
        self.step = np.maximum((turned.max(1) - self.low) / ((1 << PLANES) - 1), 1e-300)
        level = np.rint((turned - self.low[:, None]) / self.step[:, None]).astype(np.uint8)
        self.planes = [np.packbits(level >> k & 1, axis=1).view(np.uint64) for k in range(PLANES)]
        self.sum = level.sum(1, dtype=np.int64)
        self.error = np.abs(turned - self.low[:, None] - level * self.step[:, None]).sum(1)
        self.length = np.linalg.norm(vectors, axis=1)

    def intervals(self, some: slice, code: np.ndarray, factor: np.ndarray, rest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Estimated scores of anchors (down) with coded rows (across), and how far off they can be."""
        ones = np.bitwise_count(code).sum(1, dtype=np.int64)
        hit = np.zeros((len(self.ids[some]), len(code)), np.int32)
        for k, plane in enumerate(self.planes):
            for w in range(code.shape[1]):
                hit += np.bitwise_count(plane[some, w, None] & code[None, :, w]).astype(np.int32) << k
        # The sum over ones minus that over zeros, of coordinates that are low + level * step.
        product = self.step[some, None] * (2 * hit - self.sum[some, None]) + self.low[some, None] * (2 * ones - 64 * code.shape[1])
        off = np.abs(factor) * self.error[some, None] + rest * self.length[some, None]
        return product * factor, off + ROUNDING * (np.abs(factor) * np.abs(product) + self.length[some, None] * (rest + np.abs(factor) * np.sqrt(64.0 * code.shape[1])))


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(flat), -1)


def _coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        widths = np.array([len(v) for v in batch.column("vector")])
        for width in np.unique(widths):
            part = batch.filter(pa.array(widths == width))
            code, factor, rest = encode(_matrix(part.column("vector")).astype(np.float64))
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array([c.tobytes() for c in code], pa.binary()), pa.array(factor), pa.array(rest)], names=["vec_id", "label", "vector", "code", "factor", "rest"])


class BestRows:
    """The best rows met so far for each slot, by higher score, then smaller id."""

    def __init__(self, slots: int, keep: int):
        self.keep, self.slots = keep, slots
        self.slot, self.score, self.id = (np.zeros(0, np.int64) for _ in range(3))
        self.least = np.full(slots, -np.inf)

    def add(self, slot: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        slot, score, ids = (np.concatenate(x) for x in ((self.slot, slot), (self.score, score), (self.id, ids)))
        order = np.lexsort((ids, -score, slot))
        slot = slot[order]
        rank = np.arange(len(slot)) - np.searchsorted(slot, slot)
        kept = order[rank < self.keep]
        self.slot, self.score, self.id = slot[rank < self.keep], score[kept], ids[kept]
        last = rank == self.keep - 1
        self.least[slot[last]] = score[order[last]]


def _search(groups: dict[int, Anchors], slots: int, keep: int, same: bool, window: Callable[[int], tuple[np.ndarray, np.ndarray]], down: int = 512, across: int = 8192):
    """A pass over coded rows that keeps the best ``keep`` for each slot of each anchor, of the anchor's label or of others.

    ``window`` gives the least and the greatest score sought, a row for each anchor and a column for each slot.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {width: [BestRows(len(a.ids[i : i + down]) * slots, keep) for i in range(0, len(a.ids), down)] for width, a in groups.items()}
        for batch in batches:
            widths = np.array([len(v) for v in batch.column("vector")])
            for width, anchors in groups.items():
                part = batch.filter(pa.array(widths == width))
                low, high = window(width)
                for start in range(0, len(part), across):
                    rows = part.slice(start, across)
                    ids, labels = (rows.column(c).to_numpy(zero_copy_only=False) for c in ("vec_id", "label"))
                    vectors = _matrix(rows.column("vector"))
                    code = np.frombuffer(b"".join(rows.column("code").to_pylist()), np.uint64).reshape(len(ids), -1)
                    factor, rest = rows.column("factor").to_numpy(), rows.column("rest").to_numpy()
                    for held, i in zip(best[width], range(0, len(anchors.ids), down), strict=True):
                        some = slice(i, i + down)
                        least = np.maximum(low[some], held.least.reshape(-1, slots))
                        estimate, off = anchors.intervals(some, code, factor, rest)
                        fits = (estimate + off >= least.min(1)[:, None]) & (estimate - off <= high[some].max(1)[:, None])
                        fits &= (anchors.labels[some, None] == labels[None]) == same
                        a, b = np.nonzero(fits & (anchors.ids[some, None] != ids[None]))
                        score = np.concatenate([np.einsum("ij,ij->i", anchors.vectors[i + a[k : k + 65536]], vectors[b[k : k + 65536]]) for k in range(0, len(a), 65536)] or [np.zeros(0, np.int64)])
                        for slot in range(slots):
                            in_ = (score >= least[a, slot]) & (score <= high[i + a, slot])
                            held.add(a[in_] * slots + slot, score[in_], ids[b[in_]])
        for width, anchors in groups.items():
            for held, i in zip(best[width], range(0, len(anchors.ids), down), strict=True):
                yield pa.RecordBatch.from_pydict({"anchor_id": anchors.ids[i + held.slot // slots], "slot": held.slot % slots, "other_id": held.id, "score": held.score})

    return run


def _ranked(found: DataFrame, keep: int) -> DataFrame:
    """The best of what all tasks found, numbered from 1."""
    best = F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("order"), "other_id", "score")))
    ranked = found.groupBy("anchor_id", "slot").agg(F.slice(best, 1, keep).alias("best"))
    return ranked.select("anchor_id", "slot", F.posexplode("best").alias("rank", "row")).select("anchor_id", "slot", (F.col("rank") + 1).alias("rank"), "row.other_id", "row.score")


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    least_percent: int = 30,
    most_percent: int = 90,
    scale: int = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    anchors_at_once: int = 16384,
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Components are rounded down to whole ``scale``-ths; scores are integer inner products of those. Positives are an
    anchor's best rows of its own label. For each, the negatives are the best rows of other labels whose score lies
    between ``least_percent`` and ``most_percent`` of the positive's: close enough to teach something, and too far to
    be unlabelled positives. Equal scores go by the smaller id. A positive without such rows gives none.

    Rows without an id, label or vector, with null or non-finite components, or so long that doubles could not hold
    their scores exactly (about 370,000 at this scale), take no part. Vectors are compared with those of equal length. Of rows that repeat an id the smallest counts.

    Anchors are handled ``anchors_at_once`` at a time. These are sent to the tasks, and every row is read twice: for the
    positives, and for the negatives. No row is shuffled; each task returns its best rows for each anchor.
    """
    spark = vectors.sparkSession
    rows = vectors.select(vectors[id_col].cast("long").alias("vec_id"), vectors[label_col].cast("string").alias("label"), vectors[vector_col].cast("array<double>").alias("vector"), is_anchor.alias("anchor"))
    odd = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = F.transform("vector", lambda x: F.floor(x * scale))
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + (F.abs(x) * scale + 1) ** 2)
    rows = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") > 0) & ~odd).where(square < 2.0**53)
    rows = rows.select("vec_id", F.struct("label", whole.alias("vector"), "anchor").alias("row")).groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*")
    anchors = stored(rows.where("anchor").select("vec_id", "label", "vector"), "anchors")
    codes = stored(rows.select("vec_id", "label", "vector").mapInArrow(_coded, ROWS), "anchor-codes")

    cuts = anchors.approxQuantile("vec_id", [i / n for i in range(1, n)], 0.25 / n) if (n := -(-anchors.count() * 2 // anchors_at_once)) > 1 else []
    out = None
    for low, high in zip([None, *cuts], [*cuts, None], strict=True):
        inside = (F.lit(True) if low is None else F.col("vec_id") > low) & (F.lit(True) if high is None else F.col("vec_id") <= high)
        block = anchors.where(inside).orderBy("vec_id").toArrow()
        if not len(block):
            continue
        widths = np.array([len(v) for v in block["vector"]])
        groups = {}
        for width in np.unique(widths).tolist():
            part = block.filter(pa.array(widths == width))
            groups[width] = Anchors(part["vec_id"].to_numpy(), part["label"].to_numpy(), _matrix(part["vector"]))
        sent = spark.sparkContext.broadcast(groups)

        def nearest(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            ends = lambda width: tuple(np.full((len(sent.value[width].ids), 1), x) for x in (-np.inf, np.inf))
            yield from _search(sent.value, 1, positives, True, ends)(batches)

        kinds = "anchor_id long, slot long, other_id long, score long"
        chosen = _ranked(codes.mapInArrow(nearest, kinds), positives).toArrow()
        # Whole numbers between which a negative's score must lie; without a positive there is nothing between them.
        bounds = {width: (np.full((len(a.ids), positives), np.inf), np.full((len(a.ids), positives), -np.inf)) for width, a in groups.items()}
        place = {i: (width, k) for width, a in groups.items() for k, i in enumerate(a.ids.tolist())}
        for anchor, rank, score in zip(*(chosen[c].to_pylist() for c in ("anchor_id", "rank", "score")), strict=True):
            width, k = place[anchor]
            bounds[width][0][k, rank - 1] = -(-score * least_percent // 100)
            bounds[width][1][k, rank - 1] = score * most_percent // 100
        sought = spark.sparkContext.broadcast(bounds)

        def between(batches: Iterator[pa.RecordBatch], sent=sent, sought=sought) -> Iterator[pa.RecordBatch]:
            yield from _search(sent.value, positives, negatives, False, sought.value.__getitem__)(batches)

        found = _ranked(codes.mapInArrow(between, kinds), negatives).select("anchor_id", "slot", "rank", F.col("other_id").alias("negative_id"), F.col("score").alias("negative_score"))
        pairs = spark.createDataFrame(chosen).select("anchor_id", (F.col("rank") - 1).cast("long").alias("slot"), F.col("other_id").alias("positive_id"), F.col("score").alias("positive_score"))
        found = stored(found.join(pairs, ["anchor_id", "slot"]), "hard-negatives")
        out = found if out is None else out.unionByName(found)
    if out is None:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    return out.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
