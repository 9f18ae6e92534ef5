"""Near-duplicate embeddings by randomised-rotation binary codes with correction factors.

A unit vector is padded, rotated at random and reduced to the signs of its coordinates. The stored inner product
between vector and code corrects the estimate that the code gives for the cosine to any other vector: it is unbiased,
with a known bound on its error. Only pairs whose upper bound reaches the threshold are computed from both vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.llm.common import stored
from cinelake.operators.graph import component_labels

CODES = "vec_id long, copies long, label string, vector array<double>, code binary, factor double, bands array<int>"
#: Signs of a code at least; signs that name a bucket; buckets of each vector.
BITS, BAND, BANDS = 256, 16, 16
#: Standard errors within which an estimate is trusted.
SURE = 5.0


@cache
def rotation(size: int) -> np.ndarray:
    """The same random rotation in every task."""
    q, r = np.linalg.qr(np.random.default_rng(size).normal(size=(size, size)))
    return q * np.sign(np.diag(r))


def rotate(unit: np.ndarray) -> np.ndarray:
    width = unit.shape[1]
    return unit @ rotation(max(BITS, -(-width // 8) * 8))[:width]


def encode(rotated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sign codes, and the inner product of each vector with its code as a unit vector."""
    return np.packbits(rotated > 0, axis=1), np.abs(rotated).sum(1) / np.sqrt(rotated.shape[1])


def cosine_estimate(rotated: np.ndarray, codes: np.ndarray, factors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimates of the cosines between rotated unit vectors and coded ones, row by row, and the bounds of their errors."""
    size = rotated.shape[1]
    signs = 2.0 * np.unpackbits(codes, axis=1, count=size) - 1
    estimate = np.einsum("ij,ij->i", rotated, signs) / np.sqrt(size) / factors
    return estimate, SURE * np.sqrt(np.maximum(0, 1 - factors**2) / (size - 1)) / factors


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        widths = np.array([len(v) for v in batch.column("vector")])
        for width in np.unique(widths):
            part = batch.filter(pa.array(widths == width))
            codes, factors = encode(rotate(_unit(_matrix(part.column("vector")))))
            bands = codes[:, : BANDS * BAND // 8].copy().view(">u2").astype(np.int32)
            columns = [*part.select(["vec_id", "copies", "label", "vector"]).columns, pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(factors), pa.array(list(bands), pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "copies", "label", "vector", "code", "factor", "bands"])


def _compare(rows: pa.Table, least: float) -> pa.RecordBatch:
    """Links inside each group of ``rows``, which are sorted by group: for each linked vector their number and another
    vector of the same connected part."""
    get = lambda name: rows[name].combine_chunks().to_numpy(zero_copy_only=False)
    group, block, band, ids, copies, factor = (get(k) for k in ("group", "block", "band", "vec_id", "copies", "factor"))
    split = get("split")
    unit = _unit(_matrix(rows["vector"].combine_chunks()))
    rotated, bands = rotate(unit), _matrix(rows["bands"].combine_chunks())
    codes = np.frombuffer(b"".join(rows["code"].to_pylist()), np.uint8).reshape(len(ids), -1)
    links, part = np.zeros(len(ids), np.int64), np.arange(len(ids))
    found = []
    for lag in range(1, len(ids)):
        a = np.flatnonzero(group[lag:] == group[:-lag])
        if not len(a):
            break
        b = a + lag
        fresh = ~split[a] | (block[a] != block[b])
        # A pair counts in the first band that its codes share.
        fresh &= (bands[a] == bands[b]).argmax(1) == band[a]
        a, b = a[fresh], b[fresh]
        estimate, error = cosine_estimate(rotated[a], codes[b], factor[b])
        close = estimate + error >= least
        a, b = a[close], b[close]
        exact = np.einsum("ij,ij->i", unit[a], unit[b]) >= least
        a, b = a[exact], b[exact]
        np.add.at(links, a, copies[b])
        np.add.at(links, b, copies[a])
        found.append((a, b))
    if found:
        a, b = (np.concatenate(x) for x in zip(*found, strict=True))
        while (part[a] != part[b]).any():
            low = np.minimum(part[a], part[b])
            np.minimum.at(part, a, low)
            np.minimum.at(part, b, low)
    linked = links > 0
    return pa.RecordBatch.from_pydict({"vec_id": ids[linked], "links": links[linked], "other": ids[part[linked]]})


def link_vectors(vectors: DataFrame, least: float = 0.98, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", block_rows: int = 1024) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every vector.

    Vectors with equal labels are linked if their cosine, in double precision, is ``least`` or more. Those without a
    label, of other lengths, null, zero, or with null or non-finite parts link with nothing. Equal vectors are compared
    once and counted with their copies. Others meet if 16 neighbouring signs of their codes agree, in one of 16 places:
    at a cosine of 0.98 all but about one pair in 1,000 do, and closer pairs more surely. A bucket of any size is
    compared in blocks of about ``block_rows``. Rows that repeat an id count once.
    """
    rows = vectors.select(vectors[id_col].cast("long").alias("vec_id"), vectors[label_col].cast("string").alias("label"), vectors[vector_col].cast("array<double>").alias("vector"))
    rows = rows.dropDuplicates(["vec_id"])
    odd = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.col("label").isNotNull() & F.col("vector").isNotNull() & ~odd & F.exists("vector", lambda x: x != 0)
    rows = stored(rows.withColumn("vector", F.when(usable, F.col("vector"))), "vectors")
    good = rows.where("vector is not null")
    classes = good.groupBy("label", "vector").agg(F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies"))
    codes = stored(classes.select("vec_id", "copies", "label", "vector").mapInArrow(_encode, CODES), "vector-codes")

    bucket = F.xxhash64("label", F.size("vector"), "band", "key").alias("bucket")
    keys = codes.select("vec_id", "label", "vector", F.posexplode("bands").alias("band", "key")).select("vec_id", "band", bucket)
    shared = keys.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / block_rows)
    placed = keys.join(shared, "bucket").withColumn("blocks", blocks).withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks"))
    met = placed.select("vec_id", "band", "bucket", "block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("with"))
    met = met.select(
        "vec_id", "band", "block", (F.col("block") != F.col("with")).alias("_apart"), F.xxhash64("bucket", F.least("block", "with"), F.greatest("block", "with")).alias("group")
    ).withColumnRenamed("_apart", "split")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            held = rows if held is None else pa.concat_tables([held, rows])
            group = held["group"].to_numpy()
            whole = int(np.searchsorted(group, group[-1])) if len(group) else 0
            if whole:
                yield _compare(held.slice(0, whole), least)
                held = held.slice(whole)
        if held is not None and len(held):
            yield _compare(held, least)

    found = met.join(codes.drop("label"), "vec_id").repartition("group").sortWithinPartitions("group").mapInArrow(compare, "vec_id long, links long, other long")
    found = stored(found, "vector-links")
    counts = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    parts = component_labels(found.select(F.col("vec_id").alias("src"), F.col("other").alias("dst"))).select(F.col("id").alias("vec_id"), "component")
    known = codes.select("vec_id", "label", "vector", "copies").join(counts, "vec_id", "left").join(parts, "vec_id", "left")
    known = known.select("label", "vector", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
    return rows.join(known, ["label", "vector"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    ).withColumn("kept", F.col("vec_id") == F.col("component_id"))
