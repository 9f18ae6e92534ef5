"""Iterative graph algorithms on DataFrames: connected components and PageRank.

Both iterate joins and grouped aggregations until convergence; only a convergence number reaches
the driver per round. Lineage is cut with reliable checkpoints in the shared folder every few
rounds, so a long run neither grows its plan nor loses state with an executor.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHECKPOINT_EVERY = 2


def _keep(df: DataFrame, round_no: int) -> DataFrame:
    if round_no % CHECKPOINT_EVERY == 0:
        return df.checkpoint(eager=True)
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def component_labels(edges: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """``component`` for every id on an edge: the smallest id that edges lead to, within equal ``keys``.

    ``edges`` has ``keys``, ``src`` and ``dst`` and is read as undirected. Each round points every node's larger
    neighbours, then the node's smaller ones, at the smallest id among them. Edges never grow in number, a chain
    shortens by half each time, and the rounds go on until nothing changes. Only a fingerprint reaches the driver.
    """
    keys = list(keys)

    def towards_least(e: DataFrame, both_ways: bool) -> DataFrame:
        links = e.unionByName(e.select(*keys, F.col("low").alias("high"), F.col("high").alias("low"))) if both_ways else e
        least = links.groupBy(*keys, "high").agg(F.min("low").alias("least")).withColumn("least", F.least("least", "high"))
        pointed = links.join(least, [*keys, "high"])
        if both_ways:
            out = pointed.where("low > high").select(*keys, F.col("low").alias("high"), F.col("least").alias("low"))
        else:
            out = pointed.select(*keys, F.col("low").alias("high"), F.col("least").alias("low")).unionByName(least.select(*keys, "high", F.col("least").alias("low")))
        return out.where("high > low").distinct()

    found = edges.select(*keys, F.greatest("src", "dst").alias("high"), F.least("src", "dst").alias("low")).where("high > low").distinct()
    before = None
    while True:
        found = towards_least(towards_least(found, True), False).checkpoint(eager=True)
        now = found.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*keys, "high", "low").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = found.select(*keys, F.col("low").alias("id"), F.col("low").alias("component")).distinct()
    return found.select(*keys, F.col("high").alias("id"), F.col("low").alias("component")).unionByName(roots)


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``component`` (smallest id in the component) and ``size`` per node, within each ``media_type``.

    ``nodes``: ``(media_type, id)``; ``edges``: ``(media_type, src, dst)``, read as undirected.
    """
    linked = component_labels(edges, ("media_type",))
    labels = nodes.select("media_type", "id").join(linked, ["media_type", "id"], "left").withColumn("component", F.coalesce("component", "id"))
    sizes = labels.groupBy("media_type", "component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, ["media_type", "component"]).select("media_type", "id", "component", "size")


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 1e-10, max_rounds: int = 1000) -> DataFrame:
    """PageRank per ``media_type``; dangling nodes spread their rank evenly over all nodes of their
    type; ranks sum to 1 per type. Iterates until no rank moves by more than ``tol``."""
    n = nodes.groupBy("media_type").agg(F.count(F.lit(1)).alias("n"))
    e = edges.where(F.col("src") != F.col("dst")).select("media_type", "src", "dst").distinct()
    e = e.join(nodes.select("media_type", F.col("id").alias("dst")), ["media_type", "dst"], "left_semi")
    deg = e.groupBy("media_type", "src").agg(F.count(F.lit(1)).alias("deg"))
    e = e.join(deg, ["media_type", "src"]).persist(StorageLevel.MEMORY_AND_DISK)
    base = nodes.select("media_type", "id").join(F.broadcast(n), "media_type")
    out_deg = deg.select("media_type", F.col("src").alias("id"), "deg")
    base = base.join(out_deg, ["media_type", "id"], "left").persist(StorageLevel.MEMORY_AND_DISK)
    ranks = base.select("media_type", "id", "n", "deg", (F.lit(1.0) / F.col("n")).alias("rank")).persist(StorageLevel.MEMORY_AND_DISK)
    for round_no in range(1, max_rounds + 1):
        dangling = ranks.where(F.col("deg").isNull()).groupBy("media_type").agg(F.sum("rank").alias("dangling"))
        contrib = e.join(ranks.select("media_type", F.col("id").alias("src"), "rank"), ["media_type", "src"]).groupBy(
            "media_type", F.col("dst").alias("id")
        ).agg(F.sum(F.col("rank") / F.col("deg")).alias("inflow"))
        new = (
            ranks.join(contrib, ["media_type", "id"], "left")
            .join(F.broadcast(dangling), "media_type", "left")
            .select(
                "media_type",
                "id",
                "n",
                "deg",
                (
                    F.lit(1.0 - damping) / F.col("n")
                    + F.lit(damping) * (F.coalesce("inflow", F.lit(0.0)) + F.coalesce("dangling", F.lit(0.0)) / F.col("n"))
                ).alias("rank"),
                F.col("rank").alias("_old"),
            )
        )
        new = _keep(new, round_no)
        delta = new.agg(F.max(F.abs(F.col("rank") - F.col("_old")))).first()[0]
        ranks.unpersist()
        ranks = new.drop("_old")
        if delta is None or delta <= tol:
            break
    else:
        raise RuntimeError(f"ranks still moved by {delta} after {max_rounds} rounds")
    return ranks.select("media_type", "id", "rank")
