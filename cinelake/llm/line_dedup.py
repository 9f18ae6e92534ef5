"""Fuzzy line deduplication: SimHash with pigeonhole blocks, MinHash of word pairs, edit similarity and connected groups.

Lines are compared in lower case and without punctuation. Lines without words, such as blank ones and separators, always
stay. How a line is looked up depends on its length: up to six words by each two of them, up to 24 by blocks of its
SimHash, and from 16 on by MinHash keys. Similar lines differ in length by half at most, so they share a way.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from itertools import chain, combinations
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinelake.llm.common import WORD, pairs_between_components, stored
from cinelake.operators.graph import component_labels

#: Blocks of a SimHash and bits in each. A word votes in one block only, so two lines that differ in up to four words
#: agree on at least two blocks.
BLOCKS, WIDTH = 6, 21
#: MinHash keys of a line, each of two minima over its neighbouring words. Unlike blocks, they do not fade with length:
#: with every tenth word replaced, a key agrees in almost half of all cases; with every fifth, in a fifth.
SKETCHES = 16
#: Numbers of words up to which lines are looked up by word pairs and by SimHash blocks, and from which by MinHash keys.
BY_PAIRS, BY_BLOCKS, BY_SKETCHES = 6, 24, 16
#: Words of two lines together from which parities no longer tell different lines apart; these must share two MinHash keys.
CROWDED = 240
_FACTORS = np.random.default_rng(1).integers(0, 1 << 63, (SKETCHES, 2), np.uint64) * np.uint64(2) + np.uint64(1)
LINES = "doc_id long, line int, line_key long, low_blocks long, high_blocks long, words long, low_parity long, high_parity long, sketches array<int>"


def word_pair_sketches(codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """``SKETCHES`` keys of each line, from the 32-bit codes of all words and the place where each line starts."""
    following = np.append(codes[1:], 0)
    following[starts[1:] - 1] = 0
    pairs = codes.astype(np.uint64) << np.uint64(32) | following.astype(np.uint64)
    least = [[np.minimum.reduceat(pairs * x, starts) for x in two] for two in _FACTORS]
    return np.stack([((a ^ (b * _FACTORS[0, 0])) >> np.uint64(32)).astype(np.uint32).view(np.int32) for a, b in least], axis=1)


def word_pairs(words: list[str]) -> np.ndarray:
    """A key for each two words of a short line, whatever stands between them."""
    return np.array([crc32(f"{a} {b}".encode()) for a, b in {tuple(sorted(two)) for two in combinations(words, 2)}], np.uint32).view(np.int32)


class WordCodes(dict):
    """A 32-bit code of each word; about ``remembered`` words are kept, then the memory starts afresh."""

    def __init__(self, remembered: int = 200_000):
        super().__init__()
        self._remembered = remembered

    def __missing__(self, word: str) -> int:
        code = self[word] = crc32(word.encode()) * 0x9E3779B1 & 0xFFFFFFFF
        return code

    def __call__(self, lines: list[list[str]]) -> np.ndarray:
        if len(self) > self._remembered:
            self.clear()
        return np.array([*map(self.__getitem__, chain.from_iterable(lines))], np.int64)


def simhash_blocks(line: np.ndarray, code: np.ndarray, lines: int) -> np.ndarray:
    """The ``BLOCKS`` blocks of each line, from its different words. Each bit is the majority over the codes of the words
    that vote in the block; a block without words is 0."""
    place = line * BLOCKS + (code >> WIDTH) % BLOCKS
    votes = [np.bincount(place, 2 * (code >> i & 1) - 1, lines * BLOCKS) > 0 for i in range(WIDTH)]
    return (np.stack(votes, 1) @ (1 << np.arange(WIDTH))).reshape(lines, BLOCKS)


def line_hashes(lines: list[list[str]], word_codes: WordCodes) -> tuple:
    """Keys, the first and the last three SimHash blocks, numbers of words, parities in two halves, and word-pair or MinHash keys.

    Long lines have no blocks. Each different word flips one of 128 parity bits, so two lines differ in at least as many
    words as parities.
    """
    keys = np.array([int.from_bytes(blake2b(" ".join(words).encode(), digest_size=8).digest(), "little", signed=True) for words in lines], np.int64)
    if not lines:
        return *[keys] * 6, []
    lengths, codes = np.array([*map(len, lines)]), word_codes(lines)
    different = np.sort(np.repeat(np.arange(len(lines)), lengths) << 32 | codes)
    different = different[np.append(True, different[1:] != different[:-1])]
    line, code = different >> 32, different & 0xFFFFFFFF
    by_blocks = (lengths < BY_BLOCKS)[line]
    blocks = simhash_blocks(line[by_blocks], code[by_blocks], len(lines))
    low, high = (blocks[:, i : i + 3] @ (1 << WIDTH * np.arange(3)) for i in (0, 3))
    bit, starts = (code & 63).astype(np.uint64), np.searchsorted(line, np.arange(len(lines)))
    halves = [np.where(code >> 6 & 1 == half, np.uint64(1) << bit, np.uint64(0)) for half in (0, 1)]
    parities = [np.bitwise_xor.reduceat(half, starts).view(np.int64) for half in halves]
    sketches = [word_pairs(words) if len(words) <= BY_PAIRS else () for words in lines]
    long = lengths >= BY_SKETCHES
    if long.any():
        found = word_pair_sketches(codes[np.repeat(long, lengths)], np.cumsum(lengths[long]) - lengths[long])
        for i, of_line in zip(np.flatnonzero(long).tolist(), found, strict=True):
            sketches[i] = of_line
    return keys, low, high, lengths, *parities, sketches


def edit_similarity(a: list[str], b: list[str]) -> float:
    """One less the share of words to insert or delete to turn one line into the other."""
    places: dict[str, int] = {}
    for i, word in enumerate(b):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << len(b)) - 1
    state = full
    for word in a:
        both = state & places.get(word, 0)
        state = ((state + both) | (state - both)) & full
    return 2 * (len(b) - state.bit_count()) / max(1, len(a) + len(b))


def hash_lines(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Key, SimHash and MinHash keys of every line that has words."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_codes = WordCodes()
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                owners, numbers, lines = [], [], []
                part = batch.slice(first, 500)
                for doc, text in zip(part.column(0).to_pylist(), part.column(1), strict=True):
                    for i, line in enumerate((text.as_py() or "").lower().split("\n")):
                        words = WORD.findall(line)
                        if words:
                            owners.append(doc)
                            numbers.append(i)
                            lines.append(words)
                *hashes, sketches = line_hashes(lines, word_codes)
                columns = [pa.array(owners, pa.int64()), pa.array(numbers, pa.int32()), *map(pa.array, hashes), pa.array(sketches, pa.list_(pa.int32()))]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "line", "line_key", "low_blocks", "high_blocks", "words", "low_parity", "high_parity", "sketches"])

    return docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].cast("string").alias("text")).where("doc_id is not null").mapInArrow(read, LINES)


def _block_keys() -> Column:
    """A key for each two blocks that both hold words, and one for each word pair or MinHash key."""
    parts = [F.shiftright(half, WIDTH * i).bitwiseAND(F.lit((1 << WIDTH) - 1)) for half in ("low_blocks", "high_blocks") for i in range(3)]
    keys = [F.when((parts[a] > 0) & (parts[b] > 0), F.lit(i << 2 * WIDTH) + F.shiftleft(parts[a], WIDTH) + parts[b]) for i, (a, b) in enumerate(combinations(range(BLOCKS), 2))]
    return F.explode(F.concat(F.array_compact(F.array(*keys)), F.transform("sketches", lambda x, i: F.xxhash64(F.when(F.col("words") <= BY_PAIRS, -1).otherwise(i), x))))


def similar_lines(docs: DataFrame, lines: DataFrame, text_col: str, id_col: str, least: float) -> DataFrame:
    """Links ``src, dst`` between keys of different lines whose edit similarity is ``least`` or more.

    Each line that shares a block key is first compared with the first one there and the one before it. That links most
    of each group with few pairs. Then all lines that share a key, but are not joined yet, are compared, except
    those whose lengths or parities show that they differ in too many words. Text is fetched only for such lines.
    """
    columns = ("low_blocks", "high_blocks", "words", "low_parity", "high_parity", "sketches")
    firsts = lines.groupBy("line_key").agg(F.min(F.struct("doc_id", "line")).alias("place"), *(F.first(c).alias(c) for c in columns))
    keyed = firsts.select("line_key", _block_keys().alias("block"))
    bucket = Window.partitionBy("block")
    ordered = bucket.orderBy("line_key")
    others = F.array_compact(F.array_distinct(F.array(F.lag("line_key").over(ordered), F.first("line_key").over(ordered))))
    members = stored(keyed.select("block", "line_key", others.alias("others"), F.count(F.lit(1)).over(bucket).alias("n")).where("n > 1"), "similar-line-keys")
    text = docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].cast("string").alias("text")).dropDuplicates(["doc_id"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Lines can be very long, so only the words of one pair are held at a time.
        for batch in batches:
            texts = zip(batch.column(2), batch.column(3), strict=True)
            alike = [edit_similarity(*(WORD.findall((text.as_py() or "").lower()) for text in pair)) >= least for pair in texts]
            yield batch.select([0, 1]).filter(pa.array(alike, pa.bool_()))

    def linked(pairs: DataFrame) -> DataFrame:
        wanted = pairs.select(F.explode(F.array("a", "b")).alias("line_key")).distinct().join(firsts.select("line_key", "place"), "line_key")
        wanted = wanted.groupBy("place.doc_id").agg(F.collect_list(F.struct("place.line", "line_key")).alias("lines"))
        texts = text.join(wanted, "doc_id").select(F.split("text", "\n").alias("text"), F.explode("lines").alias("at")).select("at.line_key", F.get("text", F.col("at.line")).alias("text"))
        texts = stored(texts, "similar-line-texts")
        left, right = (texts.select(F.col("line_key").alias(k), F.col("text").alias(f"{k}_text")) for k in "ab")
        return stored(pairs.join(left, "a").join(right, "b").select(F.col("a").alias("src"), F.col("b").alias("dst"), "a_text", "b_text").mapInArrow(compare, "src long, dst long"), "similar-line-links")

    def fits(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        differ = np.bitwise_count((a[:, 1:3] ^ b[:, 1:3]).view(np.uint64)).sum(1, dtype=np.int64)
        words = a[:, 0] + b[:, 0]
        alike = np.maximum(differ, np.abs(a[:, 0] - b[:, 0])) <= (1 - least) * words + 1e-6
        crowded = alike & (words >= CROWDED)
        alike[crowded] = (a[crowded, 3:] == b[crowded, 3:]).sum(1) >= 2
        return alike

    def of(name: str) -> DataFrame:
        return firsts.select(F.col("line_key").alias(name), *[F.col(c).alias(f"{name}_{c}") for c in ("words", "low_parity", "high_parity", "sketches")])

    differ = F.bit_count(F.col("a_low_parity").bitwiseXOR(F.col("b_low_parity"))) + F.bit_count(F.col("a_high_parity").bitwiseXOR(F.col("b_high_parity")))
    alike = F.greatest(differ, F.abs(F.col("a_words") - F.col("b_words"))) <= (1 - least) * (F.col("a_words") + F.col("b_words")) + 1e-6
    shared = F.aggregate(F.zip_with("a_sketches", "b_sketches", lambda x, y: (x == y).cast("int")), F.lit(0), lambda n, x: n + x)
    alike &= (F.col("a_words") + F.col("b_words") < CROWDED) | (shared >= 2)
    near = members.select(F.explode("others").alias("a"), F.col("line_key").alias("b")).where("a != b").distinct()
    first = stored(near.join(of("a"), "a").join(of("b"), "b").where(alike).select("a", "b"), "similar-line-pairs")
    links = linked(first)
    labels = component_labels(links).withColumnRenamed("id", "line_key")
    # Shorter lines have fewer MinHash keys or none; the places left over are never compared.
    keys = F.slice(F.concat(F.col("sketches").cast("array<bigint>"), F.array_repeat(F.lit(0).cast("bigint"), SKETCHES)), 1, SKETCHES)
    traits = F.concat(F.array("words", "low_parity", "high_parity"), keys)
    traits = firsts.select("line_key", traits.alias("traits")).join(labels, "line_key", "left")
    # Up to three lines under a key have all been met.
    rest = members.where("n > 3").select("block", "line_key").join(traits, "line_key")
    rest = rest.select(F.col("block").alias("bucket"), F.col("line_key").alias("id"), F.coalesce("component", "line_key").alias("component"), "traits")
    left = stored(pairs_between_components(rest, fits).join(first, ["a", "b"], "left_anti"), "similar-line-pairs")
    return links.unionByName(linked(left))


def repeated_lines(docs: DataFrame, least: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, line, group_id, kept`` for every line that has words; lines count from 0.

    Equal and similar lines form connected groups, within a document and across all. The occurrence with the smallest
    document id and line number is kept. Rows without an id or text have no lines here.
    """
    lines = stored(hash_lines(docs, id_col, text_col), "line-hashes")
    links = similar_lines(docs, lines.where(F.col("words") > 1), text_col, id_col, least)
    groups = component_labels(links).select(F.col("id").alias("line_key"), "component")
    grouped = lines.select("doc_id", "line", "line_key").join(groups, "line_key", "left").select("doc_id", "line", F.coalesce("component", "line_key").alias("group_id"))
    first = grouped.groupBy("group_id").agg(F.min(F.struct("doc_id", "line")).alias("first"))
    return grouped.join(first, "group_id").select("doc_id", "line", "group_id", (F.struct("doc_id", "line") == F.col("first")).alias("kept"))


def drop_repeated_lines(docs: DataFrame, least: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one occurrence of each group of similar lines. All rows stay; a text that repeats others' lines only
    becomes empty or keeps its lines without words. Rows without an id or text, and other columns, are left as they are."""
    gone = repeated_lines(docs, least, id_col, text_col).where("not kept").groupBy("doc_id").agg(F.collect_set("line").alias("_gone")).withColumnRenamed("doc_id", "_of")
    left = F.filter(F.split(F.col(text_col), "\n"), lambda _, i: ~F.array_contains("_gone", i))
    text = F.when(F.col("_gone").isNull(), F.col(text_col)).otherwise(F.array_join(left, "\n"))
    return docs.join(gone, docs[id_col] == F.col("_of"), "left").withColumn(text_col, text).select(docs.columns)
