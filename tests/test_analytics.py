"""Approximate, iterative and learned queries checked against exact computations."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from cinelake.plans import audit, graphs
from cinelake.plans.lake import Lake


def test_pagerank_matches_power_iteration(spark, sf001):
    got = {(r.media_type, r.id): r.rank for r in graphs.related_title_rank(spark, sf001).collect()}
    lake = Lake(spark, sf001)
    nodes = [(r.media_type, r.id) for r in lake.latest_details.select("media_type", "id").collect()]
    recs = lake.latest_details.select("media_type", "id", F.col("doc.recommendations.results.id").alias("r")).collect()
    for mt in ("movie", "tv"):
        ids = sorted(i for m, i in nodes if m == mt)
        pos = {i: k for k, i in enumerate(ids)}
        n = len(ids)
        out = {i: set() for i in ids}
        for r in recs:
            if r.media_type == mt:
                out[r.id] = {d for d in (r.r or []) if d is not None and d in pos and d != r.id}
        rank = np.full(n, 1.0 / n)
        for _ in range(1000):
            new = np.full(n, 0.15 / n)
            dangling = sum(rank[pos[i]] for i in ids if not out[i])
            new += 0.85 * dangling / n
            for i in ids:
                for d in out[i]:
                    new[pos[d]] += 0.85 * rank[pos[i]] / len(out[i])
            delta = np.abs(new - rank).max()
            rank = new
            if delta <= 1e-12:
                break
        assert abs(sum(got[(mt, i)] for i in ids) - 1.0) < 1e-9
        for i in ids:
            assert abs(got[(mt, i)] - rank[pos[i]]) < 1e-8


def test_quantiles_within_rank_tolerance(spark, sf001):
    got = {(r.media_type, r.year): r for r in audit.popularity_quantiles(spark, sf001).collect()}
    values = {}
    for r in Lake(spark, sf001).discover.where("popularity IS NOT NULL").select("media_type", "year", "popularity").collect():
        values.setdefault((r.media_type, r.year), []).append(r.popularity)
    assert set(got) == set(values)
    for key, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[key].n == n
        for q, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.99, "p99")):
            v = got[key][col]
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks, (key, col)
            assert min(abs(r - q * n) for r in ranks) <= max(1.0, 0.01 * n) + 1


def test_language_identifier_holds_out_accurately(spark, sf001):
    from cinelake.operators import langid

    lake = Lake(spark, sf001)
    texts = graphs.translation_texts(lake)
    held = graphs.held_out(texts)
    model = langid.train(texts.where(~held))
    assert langid.accuracy(model, texts.where(held)) >= 0.9
    out = graphs.language_identifier(spark, sf001)
    assert out.where("language IS NULL").count() == 0


def test_repair_reruns_find_nothing_dirty(spark, sf001):
    from cinelake.operators import incremental as M
    from cinelake.plans import maintenance
    from cinelake.session import lake_dir

    first = maintenance.repair_duplicates(spark, sf001)
    assert first.where("dirty").count() > 0
    path = lake_dir(spark, sf001, "discover_landed")
    order = [F.col("popularity").desc_nulls_last(), F.col("page_uid").asc(), F.col("pos").asc()]
    again = M.repair_duplicates(spark, path, ["media_type", "year"], ["id"], order, maintenance.RECORD_SCHEMA)
    assert again.where("dirty").count() == 0
