"""Hard negatives against scores of all pairs. All vectors are made up."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cinelake.llm.hard_negatives import Anchors, encode, mine_hard_negatives

ROWS = "vec_id long, embedding array<double>, label int, score string"


def plain_negatives(rows: dict[int, tuple[np.ndarray, int]], every: int) -> set[tuple]:
    whole = {i: (np.floor(v * 256).astype(np.int64), label) for i, (v, label) in rows.items()}
    found = set()
    for anchor, (v, label) in whole.items():
        if anchor % every:
            continue
        scores = sorted((-int(v @ w), i, other) for i, (w, other) in whole.items() if i != anchor and len(w) == len(v))
        for positive, i, _ in [s for s in scores if s[2] == label][:5]:
            fits = [(n, j) for n, j, other in scores if other != label and 30 * -positive <= 100 * -n <= 90 * -positive]
            found |= {(anchor, i, rank, j, -positive, -n) for rank, (n, j) in enumerate(fits[:10], 1)}
    return found


def test_intervals_hold_the_true_scores():
    rng = np.random.default_rng(3)
    for size in (3, 64, 100):
        x = rng.integers(-300, 300, (200, size)) * rng.choice([0, 1, 9], (200, 1))
        anchors = Anchors(np.arange(200), np.zeros(200), x)
        estimate, off = anchors.intervals(slice(0, 200), *encode(x.astype(float)))
        assert (np.abs(estimate - x @ x.T) <= off).all()
        length = np.linalg.norm(x, axis=1)
        assert np.median((off / np.maximum(1, np.outer(length, length)))[x.any(1)]) < 0.5


@pytest.mark.parametrize("at_once", [8, 16384])
def test_negatives_equal_all_pairs(spark, at_once):
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(6, 24))
    rows = {i: ((centres[i % 6] + rng.normal(size=24)) / 7, int(rng.integers(0, 4))) for i in range(600)}
    # Copies and nearly a third of all rows alike: ties go by id.
    rows |= {i: rows[5] for i in range(600, 900)}
    rows |= {i: (rng.normal(size=7), i % 2) for i in range(900, 960)}
    odd = [(961, None, 1), (962, [None, 1.0], 1), (963, [float("nan")] * 24, 1), (964, [float("inf")] * 24, 1), (965, [1.0] * 24, None), (966, [], 1), (1000, [1e300] * 24, 1), (None, [1.0] * 24, 1)]
    table = [(i, v.tolist(), label, "x") for i, (v, label) in rows.items()] + [(*o, "x") for o in odd] + [(0, rows[0][0].tolist(), rows[0][1], "x")]
    found = mine_hard_negatives(spark.createDataFrame(table, ROWS).repartition(4), F.col("vec_id") % 20 == 0, anchors_at_once=at_once)
    assert found.dtypes[2] == ("rank", "int")
    found = [tuple(r) for r in found.collect()]
    assert len(found) == len(set(found)) and set(found) == plain_negatives(rows, 20)
    assert mine_hard_negatives(spark.createDataFrame([], ROWS), F.col("vec_id") % 20 == 0).count() == 0
