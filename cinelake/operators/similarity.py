"""Near-duplicate texts: MinHash signatures with banded LSH, verified by exact Jaccard similarity.

Each text becomes the set of its lower-case 3-word shingles. ``num_hashes`` MinHash values come from
one grouped aggregation over the exploded shingles (JVM hash arithmetic, no Python); ``bands``
groups of ``rows_per_band`` values form bucket keys, and texts sharing any bucket become candidate
pairs. Candidates are verified with
the exact Jaccard similarity of their shingle sets, so every returned pair truly reaches the
threshold; with 10 bands of 5 rows a pair at similarity 0.8 is found with probability about 0.98.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import NGram
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


PRIME = 2147483647  # 2^31 - 1: products of two values below it fit in 64 bits


def _coefficients(n: int, seed: int = 20240607) -> list[tuple[int, int]]:
    """Fixed pseudo-random ``(a, b)`` pairs of the universal hash family, reproducible across runs."""
    import random

    rnd = random.Random(seed)
    return [(rnd.randrange(1, PRIME), rnd.randrange(0, PRIME)) for _ in range(n)]


def words_sql(text: str) -> str:
    """SQL: lower-case white-space tokens of ``text``."""
    return f"filter(split(lower({text}), '\\\\s+'), w -> w != '')"


def near_duplicates(
    docs: DataFrame,
    key: Sequence[str],
    text: str,
    threshold: float = 0.8,
    bands: int = 10,
    rows_per_band: int = 5,
    min_words: int = 10,
) -> DataFrame:
    """Pairs ``(a, b)`` of distinct keys, ``a < b``, whose texts have shingle Jaccard >= ``threshold``."""
    key = list(key)
    num_hashes = bands * rows_per_band
    tokens = docs.select(*key, F.expr(f"coalesce({words_sql(text)}, array())").alias("_w")).where(F.size("_w") >= min_words)
    grams = NGram(n=3, inputCol="_w", outputCol="_g").transform(tokens)
    sets = grams.select(*key, F.array_distinct("_g").alias("sh")).where(F.size("sh") > 0)
    # MinHash: one base hash per shingle, then ``num_hashes`` universal hashes (a * h + b) mod p as
    # plain arithmetic columns, reduced with one grouped min per function (all code-generated).
    base = sets.select(*key, F.explode("sh").alias("s")).select(*key, F.pmod(F.xxhash64("s"), F.lit(PRIME)).alias("h"))
    coeffs = _coefficients(num_hashes)
    mins = [F.min(F.pmod(F.col("h") * F.lit(a) + F.lit(b), F.lit(PRIME))).alias(f"m{i}") for i, (a, b) in enumerate(coeffs)]
    sigs = base.groupBy(*key).agg(*mins).select(*key, F.array(*[F.col(f"m{i}") for i in range(num_hashes)]).alias("sig"))
    # The shingle sets feed the band join and both sides of the verification; a reliable checkpoint
    # in the shared folder computes them once instead of re-reading and re-parsing the input.
    signed = sets.join(sigs, key).checkpoint(eager=True)
    sets = signed.select(*key, "sh")
    band_keys = F.expr(
        f"transform(sequence(0, {bands - 1}), b -> named_struct('band', b, 'bucket', xxhash64(slice(sig, b * {rows_per_band} + 1, {rows_per_band}))))"
    )
    buckets = signed.select(*key, F.explode(band_keys).alias("bk")).select(*key, "bk.band", "bk.bucket")
    a = buckets.select(*[F.col(k).alias(f"{k}_a") for k in key], "band", "bucket")
    b = buckets.select(*[F.col(k).alias(f"{k}_b") for k in key], "band", "bucket")
    ordered = F.struct(*[F.col(f"{k}_a") for k in key]) < F.struct(*[F.col(f"{k}_b") for k in key])
    cand = a.join(b, ["band", "bucket"]).where(ordered).select(*[f"{k}_a" for k in key], *[f"{k}_b" for k in key]).distinct()
    sa = sets.select(*[F.col(k).alias(f"{k}_a") for k in key], F.col("sh").alias("sh_a"))
    sb = sets.select(*[F.col(k).alias(f"{k}_b") for k in key], F.col("sh").alias("sh_b"))
    scored = cand.join(sa, [f"{k}_a" for k in key]).join(sb, [f"{k}_b" for k in key])
    inter = F.size(F.array_intersect("sh_a", "sh_b"))
    union = F.size(F.array_union("sh_a", "sh_b"))
    sim = (inter / union).cast("double")
    return scored.select(*[f"{k}_a" for k in key], *[f"{k}_b" for k in key], sim.alias("similarity")).where(F.col("similarity") >= threshold)
