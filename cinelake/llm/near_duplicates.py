"""Near-duplicate documents by order MinHash, verified by banded alignment.

Texts are compared as sequences of five-word shingles. The similarity of two texts is the number of shingles that
align in the same order, divided by all shingles of both, an aligned pair counting once.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.llm.common import WORD, pairs_between_components, stored
from cinelake.operators.graph import component_labels

SHINGLE = 5
#: Equal sketches, of 16, that two texts must have to be aligned. Texts that only quote the same passage seldom have them.
EQUAL = 3
#: Texts under one sketch up to which all are compared; beyond, they must also share a second sketch.
WIDE = 256
SKETCHES = "doc_id long, text_key long, shingles long, sketches array<long>, outline array<long>"
#: Bytes of an outline, and standard errors by which it may understate a similarity.
PLACES, SURE = 64, 3.5
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Shingler:
    """Hashes of a text's five-word shingles, in text order. Case and punctuation do not count; a shorter text is one
    shingle, one without words has none."""

    def __init__(self, remembered: int = 1_000_000):
        self._known: dict[str, int] = {}
        self._remembered = remembered

    def __call__(self, text: str | None) -> np.ndarray:
        known = self._known
        if len(known) > self._remembered:
            known.clear()
        codes = []
        for word in WORD.findall((text or "").lower()):
            code = known.get(word)
            if code is None:
                data = word.encode()
                code = known[word] = int.from_bytes(blake2b(data, digest_size=8).digest(), "little")
            codes.append(code)
        words = np.array(codes, np.uint64)
        n = min(SHINGLE, len(words))
        out = np.zeros(len(words) - n + 1 if n else 0, np.uint64)
        for i in range(n):
            out = _mixed(out * _MIX + words[i : len(words) - n + 1 + i])
        return out


def outline(shingles: np.ndarray) -> np.ndarray:
    """``PLACES`` bytes, each of the least shingle in one part of all hashes; 0 where the text has none there.

    The share of equal bytes estimates how many shingles two texts have in common, whatever their order.
    """
    drawn = np.sort(_mixed(shingles ^ _MIX))
    place = (drawn >> np.uint64(58)).astype(np.int64)
    first = np.append(True, place[1:] != place[:-1])
    out = np.zeros(PLACES, np.uint8)
    out[place[first]] = drawn[first] % np.uint64(255) + np.uint64(1)
    return out.view(np.int64)


def may_be_alike(a: np.ndarray, b: np.ndarray, least: float) -> np.ndarray:
    """Whether the outlines, row by row, allow a similarity of ``least``."""
    a, b = (np.ascontiguousarray(x).view(np.uint8) for x in (a, b))
    used = (a > 0) | (b > 0)
    known = used.sum(1)
    return ((a == b) & used).sum(1) >= least * known - SURE * np.sqrt(least * (1 - least) * known)


def order_sketches(shingles: np.ndarray, sketches: int, size: int) -> np.ndarray:
    """``sketches`` hashes, each of the ``size`` shingles that are smallest under one random order, as they stand in the text.

    Repeated shingles count apart, by their occurrence. Two texts share a sketch if they share these shingles and
    their order, so the chance falls with each edit and each exchange of passages.
    """
    order = np.argsort(shingles, kind="stable")
    ranked = shingles[order]
    new = np.concatenate([[True], ranked[1:] != ranked[:-1]])
    at = np.arange(len(shingles))
    occurrence = np.empty(len(shingles), np.uint64)
    occurrence[order] = at - np.maximum.accumulate(np.where(new, at, 0))
    labelled = _mixed(shingles + occurrence * _MIX)
    out = np.zeros(sketches, np.uint64)
    for k, seed in enumerate(_mixed(np.arange(1, sketches + 1, dtype=np.uint64) * _MIX)):
        drawn = _mixed(labelled ^ seed)
        least = np.sort(np.argpartition(drawn, size - 1)[:size]) if len(drawn) > size else at
        code = np.uint64(0)
        for x in labelled[least]:
            code = np.uint64((int(code) * 0x100000001B3 + int(x)) & 0xFFFFFFFFFFFFFFFF)
        out[k] = code
    return out.view(np.int64)


def aligned_similarity(a: np.ndarray, b: np.ndarray, least: float) -> float:
    """Shingles of ``a`` and ``b`` aligned in order, over all of both; 0 where ``least`` is out of reach.

    Texts that similar leave few shingles unaligned, so only places that lie within that band can match. The
    common start and end are cut off; the rest is aligned 64 and more places at a time, in the bits of one number.
    """
    n, m = len(a), len(b)
    need = least * (n + m) / (1 + least)
    if min(n, m) < need or not n:
        return 0.0
    band = int(max(n, m) - need) + 1
    short = min(n, m)
    differ = np.flatnonzero(a[:short] != b[:short])
    start = int(differ[0]) if len(differ) else short
    differ = np.flatnonzero(a[n - short + start :][::-1] != b[m - short + start :][::-1])
    end = int(differ[0]) if len(differ) else short - start
    rest_a, rest_b = a[start : n - end].tolist(), b[start : m - end].tolist()
    places: dict[int, int] = {}
    for j, x in enumerate(rest_b):
        places[x] = places.get(x, 0) | 1 << j
    full = (1 << len(rest_b)) - 1
    state, width = full, (1 << (2 * band + 1)) - 1
    for i, x in enumerate(rest_a):
        found = places.get(x)
        if found:
            found &= width << (i - band) if i >= band else width >> (band - i)
            both = state & found
            state = ((state + both) | (state - both)) & full
    common = start + end + len(rest_b) - state.bit_count()
    return common / (n + m - common)


def sketch_documents(docs: DataFrame, id_col: str, text_col: str, sketches: int, size: int) -> DataFrame:
    """``doc_id``, ``text_key`` (equal for texts of equal words), number of shingles and order sketches of every document."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler()
        for batch in batches:
            keys, sizes, found, outlines = [], [], [], []
            for text in batch.column(1):
                shingles = shingler(text.as_py())
                sizes.append(len(shingles))
                keys.append(int.from_bytes(blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True))
                found.append(order_sketches(shingles, sketches, size) if len(shingles) else np.zeros(0, np.int64))
                outlines.append(outline(shingles) if len(shingles) else np.zeros(0, np.int64))
            lists = [pa.array(x, pa.list_(pa.int64())) for x in (found, outlines)]
            columns = [batch.column(0), pa.array(keys, pa.int64()), pa.array(sizes, pa.int64()), *lists]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "text_key", "shingles", "sketches", "outline"])

    return docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].cast("string").alias("text")).where("doc_id is not null").mapInArrow(sketch, SKETCHES)


def leader_pairs(texts: DataFrame) -> DataFrame:
    """Pairs ``(a, b)`` to align first, from ``doc_id, sketches`` of different texts.

    Texts meet under each sketch and under each two neighbouring sketches. There every text is paired with one leader,
    not with all others: the text whose sketches most texts share. That is the source from which a group's copies were
    edited, or the one closest to it. The longer keys part texts that only quote the same passage. This links most of
    each group with few pairs; ``remaining_pairs`` has the others.
    """
    after = F.concat(F.slice("sketches", 2, F.greatest(F.size("sketches") - 1, F.lit(0))), F.slice("sketches", 1, 1))
    keys = F.concat(
        F.transform("sketches", lambda x, i: F.xxhash64(i, x)), F.transform(F.arrays_zip(F.col("sketches").alias("x"), after.alias("y")), lambda p, i: F.xxhash64(i, p["x"], p["y"]))
    )
    rows = texts.select("doc_id", F.explode(keys).alias("key"))
    shared = rows.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    members = stored(rows.join(shared, "key"), "near-duplicate-keys")
    typical = members.groupBy("doc_id").agg(F.sum("n").alias("weight"))
    leaders = members.join(typical, "doc_id").groupBy("key").agg(F.max(F.struct("weight", (-F.col("doc_id")).alias("id"))).alias("top")).select("key", (-F.col("top.id")).alias("leader"))
    pairs = members.join(leaders, "key").where("doc_id != leader").select(F.least("doc_id", "leader").alias("a"), F.greatest("doc_id", "leader").alias("b")).distinct()
    of = lambda name: texts.select(F.col("doc_id").alias(name), F.col("sketches").alias(f"{name}_sketches"))
    equal = F.aggregate(F.zip_with("a_sketches", "b_sketches", lambda x, y: (x == y).cast("int")), F.lit(0), lambda n, x: n + x)
    return pairs.join(of("a"), "a").join(of("b"), "b").where(equal >= EQUAL).select("a", "b")


def remaining_pairs(texts: DataFrame, components: DataFrame, aligned: DataFrame, least: float) -> DataFrame:
    """All other pairs ``(a, b)`` with at least ``EQUAL`` equal sketches, from ``doc_id, shingles, sketches, outline``: those
    in different ``components`` that are not ``aligned`` yet and whose lengths and outlines allow a similarity of ``least``.

    Such pairs share more than one sketch, so where many texts meet under one, they are parted by each of the others.
    A pair is found once, under the first sketch that it shares; the last places are left out, as too few follow them.
    """
    labelled = texts.select(F.col("doc_id").alias("id"), "sketches").join(components, "id", "left").select("id", F.coalesce("component", "id").alias("component"), "sketches", F.posexplode("sketches").alias("place", "sketch"))
    count = F.size("sketches")
    members = labelled.where(F.col("place") <= count - EQUAL).select("id", "component", "place", F.xxhash64("place", "sketch").alias("bucket"))
    sizes = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    # Few texts share a sketch with one of another group, so only theirs are carried on.
    traits = texts.select(F.col("doc_id").alias("id"), F.concat(F.array("shingles"), "outline").alias("traits"), "sketches")
    ahead = 3 + PLACES // 8
    members = stored(members.join(sizes.select("bucket", "n"), "bucket"), "near-duplicate-keys").join(traits, "id")
    # Of the places that two texts share, they are looked for under the first and, where texts are many, the second.
    parted = members.where(F.col("n") > WIDE).select("*", F.posexplode("sketches").alias("other", "second")).where((F.col("other") > F.col("place")) & (F.col("other") <= count - EQUAL + 1))
    parted = parted.withColumn("bucket", F.xxhash64("bucket", "other", "second"))

    def columns(second: Column) -> list[Column]:
        return [F.col("bucket"), F.col("id"), F.col("component"), F.concat(F.array(F.col("place").cast("long"), second.cast("long")), "traits", "sketches").alias("traits")]

    def fits(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        alike = np.minimum(a[:, 2], b[:, 2]) >= least * np.maximum(a[:, 2], b[:, 2])
        same = a[alike, ahead:] == b[alike, ahead:]
        place, second = a[alike, 0], a[alike, 1]
        met_first = same.argmax(1) == place
        same[np.arange(len(same)), place] = False
        alike[alike] = met_first & (same.sum(1) >= EQUAL - 1) & ((second < 0) | (same.argmax(1) == second))
        alike[alike] = may_be_alike(a[alike, 3:ahead], b[alike, 3:ahead], least)
        return alike

    together = members.where(F.col("n") <= WIDE).select(columns(F.lit(-1))).unionByName(parted.select(columns(F.col("other"))))
    return pairs_between_components(together, fits).join(aligned, ["a", "b"], "left_anti")


def near_duplicate_groups(docs: DataFrame, least: float = 0.8, id_col: str = "doc_id", text_col: str = "text", sketches: int = 16, size: int = 3) -> DataFrame:
    """``doc_id, group_id, kept`` for every document: ``group_id`` is the smallest id in its group of near duplicates.

    Texts of equal words form a group at once; one of each is compared further. Pairs below a similarity of ``least``
    are never linked. Null and empty texts are equal to each other. Repeated ids count as one document. Rows
    without an id are not listed: nothing can name them. All texts that share three of the 16 sketches are compared,
    unless other links join them already. At a similarity of 0.8, two texts share a given sketch in about half of all
    cases, so a pair is missed about once in 600, and more similar ones less often.
    """
    documents = stored(sketch_documents(docs, id_col, text_col, sketches, size), "order-sketches")
    classes = documents.groupBy("text_key").agg(F.min("doc_id").alias("first"), F.first("shingles").alias("shingles"), F.first("sketches").alias("sketches"), F.first("outline").alias("outline"))
    different = classes.select(F.col("first").alias("doc_id"), "shingles", "sketches", "outline")

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler()
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([shingler(t.as_py()).tobytes() for t in batch.column(1)], pa.binary())], names=["doc_id", "shingles"])

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            like = [aligned_similarity(*(np.frombuffer(x.as_py(), np.uint64) for x in row), least) for row in zip(batch.column(2), batch.column(3), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(like, pa.float64())], names=["src", "dst", "similarity"])

    def linked(pairs: DataFrame) -> DataFrame:
        named = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
        texts = docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].cast("string").alias("text")).join(named, "doc_id")
        shingles = stored(texts.mapInArrow(shingle, "doc_id long, shingles binary").dropDuplicates(["doc_id"]), "near-duplicate-texts")
        left, right = (shingles.select(F.col("doc_id").alias(k), F.col("shingles").alias(f"{k}_shingles")) for k in "ab")
        found = pairs.join(left, "a").join(right, "b").select("a", "b", "a_shingles", "b_shingles").mapInArrow(align, "src long, dst long, similarity double")
        return stored(found.where(F.col("similarity") >= least).select("src", "dst"), "near-duplicate-links")

    first = stored(leader_pairs(different), "near-duplicate-pairs")
    links = linked(first)
    others = remaining_pairs(different, component_labels(links), first, least)
    # Pairs are few bytes each but long to align, so their number of parts is fixed rather than chosen by size.
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    others = stored(others.repartition(parts, "a", "b"), "near-duplicate-pairs")
    found = component_labels(links.unionByName(linked(others))).select(F.col("id").alias("first"), "component")
    groups = classes.select("text_key", "first").join(found, "first", "left").select("text_key", F.coalesce("component", "first").alias("group_id"))
    return documents.select("doc_id", "text_key").distinct().join(groups, "text_key").groupBy("doc_id").agg(F.min("group_id").alias("group_id")).withColumn("kept", F.col("doc_id") == F.col("group_id"))


def drop_near_duplicates(docs: DataFrame, least: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without those that nearly repeat another; of each group the smallest id stays. Rows without an id stay."""
    dropped = near_duplicate_groups(docs, least, id_col, text_col).where("not kept").select(F.col("doc_id").alias(id_col))
    return docs.join(dropped, id_col, "left_anti").select(docs.columns)
