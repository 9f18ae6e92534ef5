"""The corpus operators on small tables against plain versions of what they compute. All texts are made up."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cinelake.llm import elias_fano, near_duplicates, token_files, web_archive
from cinelake.llm.common import WORD
from cinelake.llm.decontamination import build_indexes, leaked_items
from cinelake.llm.licenses import scan_licenses
from cinelake.llm.line_dedup import drop_repeated_lines, edit_similarity, repeated_lines
from cinelake.llm.near_duplicates import Shingler, aligned_similarity, drop_near_duplicates, may_be_alike, near_duplicate_groups, outline
from cinelake.llm.packing import near_equal_windows, pack_documents
from cinelake.llm.sharding import shard_rows
from cinelake.llm.tokens import TextEncoder, default_tokenizer, tokenizer_definition
from cinelake.llm.toxicity import SubwordClassifier, fit_toxicity, toxicity
from cinelake.llm.vector_duplicates import _unit, cosine_estimate, encode, link_vectors, rotate

DOCS = "doc_id long, text string, lang string, source string, n_chars long, line int, shard string, start string"


def prose(n: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice(["ba", "ko", "ri", "tu", "sen", "mol"]) for _ in range(rng.randint(2, 4))) for _ in range(n)]


@pytest.fixture(scope="module")
def odd(spark):
    """Null, empty and very long texts, odd white space, repeated rows and columns named like results."""
    texts = [None, "", " \n\n ", "one", "tab\tand blank \n\n  end ", "<|endoftext|> is text", " ".join(prose(30_000, 1)), "\n".join(["and and and and and and"] * 50), "one"]
    rows = [(i, t, None, None, None, None, None, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3], (None, "no id here at all", None, None, None, None, None, None)], DOCS).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(default_tokenizer())


def test_words_encode_like_whole_texts(tokenizer):
    encode_text = TextEncoder(tokenizer_definition(), remembered=50)
    rng = random.Random(3)
    parts = ["a", "B9", " ", "  ", "\n", "\n ", "\t", " ", "'ll", "...", "é", "日本", "\x1c", "\r\n", "🙂", "<|endoftext|>", "<|endof"]
    for text in ["", " ", *("".join(rng.choices(parts, k=30)) for _ in range(400))]:
        assert np.frombuffer(encode_text(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_encoder_holds_a_bounded_number_of_words(tokenizer):
    encode_text = TextEncoder(tokenizer_definition())
    # Words made up for the test, from letters only, as new ones keep coming in a large corpus.
    letters = str.maketrans("0123456789", "aeioustnré")
    texts = [" ".join(f"w{i}".translate(letters) for i in range(first, first + 10_000)) for first in range(0, 450_000, 10_000)]
    assert all(np.frombuffer(encode_text(t), "<u4").tolist() == tokenizer.encode(t, add_special_tokens=False).ids for t in texts[::9])
    for t in texts:
        encode_text(t)
    assert len(encode_text) <= 210_001


def test_new_words_skip_the_whole_tokenizer(tokenizer, monkeypatch):
    encode_text = TextEncoder(tokenizer_definition())
    monkeypatch.setattr(encode_text, "_encode", None)
    text = "Words über naïve kovaltusen molribasen"
    assert np.frombuffer(encode_text(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_packing_keeps_every_token_once(odd, none, tokenizer):
    rows = pack_documents(odd).toPandas()
    texts = {r["doc_id"]: r["text"] for r in odd.collect()}
    counts = odd.groupBy("doc_id").count().toPandas().set_index("doc_id")["count"]
    for doc, part in rows[rows.doc_id.notna()].groupby("doc_id"):
        ids = [*tokenizer.encode(texts[doc] or "", add_special_tokens=False).ids, 0]
        assert part.length.sum() == len(ids) * counts[doc]
        for piece in part.itertuples():
            assert np.frombuffer(piece.ids, "<u4").tolist() == ids[piece.start : piece.start + piece.length]
    for _, part in rows.sort_values("offset").groupby("sequence_id"):
        assert part.offset.tolist() == (part.length.cumsum() - part.length).tolist() and part.length.sum() <= 1024
    assert pack_documents(none).count() == 0


def test_differencing_balances_windows():
    sizes = np.random.default_rng(1).integers(1, 256, 600).tolist()
    sums = np.bincount(near_equal_windows(sizes, 70), weights=sizes)
    assert sums.sum() == sum(sizes) and sums.max() - sums.min() <= 8


def test_elias_fano_lists():
    rng = np.random.default_rng(2)
    for values in ([], [0], [7] * 600, np.sort(rng.integers(0, 1 << 45, 3000)), np.cumsum(rng.integers(0, 900, 5000))):
        values = np.array(values, np.int64)
        data = elias_fano.encode(values)
        found = elias_fano.EliasFano(data)
        assert found.values().tolist() == values.tolist() == [found.select(i) for i in range(len(values))]
    assert len(data) * 8 / len(values) < 13


def test_token_files_round_trip(spark, odd, none, tokenizer):
    files = token_files.write_token_files(odd, file_tokens=5000)
    rows = token_files.read_token_files(spark, files).orderBy("start").collect()
    assert [r["doc_id"] for r in rows] == [None, 0, 1, 2, 3, 3, 4, 5, 6, 7, 8]
    texts, at = {r["doc_id"]: r["text"] for r in odd.collect()}, 0
    for r in rows:
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert r["start"] == at and r["n_tokens"] == len(ids) and ids == [*tokenizer.encode(texts[r["doc_id"]] or "", add_special_tokens=False).ids, 2]
        at += len(ids)
    first = token_files.TokenFile(files.orderBy("part", "piece").first()["file"])
    assert first.document(1).tolist() == np.frombuffer(rows[1]["ids"], "<u4").tolist()
    assert token_files.read_token_files(spark, token_files.write_token_files(none)).count() == 0


def test_web_archives_round_trip(spark):
    long, short = "<p>long page</p>" * 20, "<p>short</p>"
    pages = [(5, "http://a.example/x y\r\nz", long), (2, None, long), (9, "http://b.example/é", short), (3, "u", short), (4, "u", None), (None, "u", long), (9, "http://b.example/é", short)]
    pages += [(100 + i, f"http://c.example/{i}", f"{i} " * 3000) for i in range(40)]
    table = spark.createDataFrame([(*p, "clash") for p in pages], "page_id long, url string, html string, payload string")
    index = web_archive.write_bundles(web_archive.mark_revisits(table), frame_bytes=20_000)
    rows = web_archive.read_records(spark, index).collect()
    texts = {p[0]: p[2] or "" for p in pages}
    assert len(rows) == len(pages) and index.select(F.max("frame")).first()[0] > 0
    for r in rows:
        payload = texts[r["page_id"]].encode()
        revisit = r["page_id"] in (5, None)
        assert (r["record_type"], r["refers_to"]) == (("revisit", 2) if revisit else ("response", None))
        assert r["payload_bytes"] == len(payload) and r["payload_digest"] == hashlib.sha256(payload).hexdigest()
        assert r["payload"] == (None if revisit else payload)
    one = web_archive.read_records(spark, index.where("page_id = 117")).collect()
    assert [bytes(r["payload"]).decode() for r in one] == ["17 " * 3000]
    assert web_archive.read_records(spark, web_archive.write_bundles(web_archive.mark_revisits(table.limit(0)))).count() == 0


def test_license_places_match_a_plain_search(spark, odd, none):
    phrases = {"gpl": "gnu general public license", "apache": "apache license", "cc-by": "cc by", "mit": "mit license"}
    rng = random.Random(5)
    parts = "gnu general public license Apache LICENSE cc by CC-BY mit License, KIT é x".split()
    notice = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"
    texts = [" ".join(rng.choices(parts, k=40)) for _ in range(60)] + [notice]
    rows = scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    for text, row in zip(texts, rows, strict=True):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        found = sorted((label, i) for label, p in phrases.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split())
        assert row["n_words"] == len(words) and sorted(map(tuple, row["places"])) == found
    assert rows[-1]["notice_labels"] == ["bsd"] and rows[-1]["license_score"] > 0.99
    assert {r["license_score"] for r in scan_licenses(odd).collect()} == {0.0} and scan_licenses(none).count() == 0


def test_shards_are_even_and_gapless(spark, none):
    # A third of the rows share one text.
    rows = spark.range(6000).selectExpr("id as row_key", "if(id % 3 = 0, 77, xxhash64(id)) as group_key", "1 + id % 50 as size", "'x' as start")
    found = shard_rows(rows, shards=16, block_rows=100).toPandas()
    sums = found.groupby("shard")["size"].sum()
    assert len(found) == 6000 and sums.max() - sums.min() < 100
    assert all(sorted(part.slot) == list(range(len(part))) for _, part in found.groupby("shard"))
    whole = found[found.group_key != 77].groupby("group_key").shard.nunique()
    assert whole.max() == 1
    assert shard_rows(rows.limit(0)).count() == 0
    same = shard_rows(spark.createDataFrame([(None, None, 5)] * 4, "row_key long, group_key long, size long")).toPandas()
    assert same.shard.nunique() == 1 and sorted(same.slot) == [0, 1, 2, 3]


def test_toxicity_finds_unseen_spellings(spark, odd, none):
    def text(i: int, toxic: bool) -> str:
        words = prose(60 if i % 9 else 900, i)
        return " ".join([*words[:30], random.Random(i).choice(["grumblefuss", "snarkwort", "blatherskite"]), *words[30:]] if toxic else words)

    texts, labels = [text(i, i % 2 == 1) for i in range(600)], [i % 2 for i in range(600)]
    scorer = SubwordClassifier(buckets=1 << 14).fit(texts, labels).scorer()
    unseen = [" ".join([*prose(80, 9000 + i), w, *prose(80, 9500 + i)]) for i, w in enumerate(["grumblefusss", "snarkworts", "blatherskites"] * 10)]
    clean = [" ".join(prose(160, 7000 + i)) for i in range(30)]
    assert (scorer(unseen, {}) >= 0.7).mean() > 0.9 and (scorer(clean, {}) >= 0.7).mean() < 0.1
    scores = odd.select("text", toxicity(F.col("text"), scorer).alias("score")).collect()
    assert all(0 <= r["score"] <= 1 for r in scores) and {r["score"] for r in scores if not r["text"]} == {0.0}
    assert none.select(toxicity(F.col("text"), scorer)).count() == 0
    nobody = spark.createDataFrame([], "doc_id long, toxic int")
    assert {r[0] < 0.01 for r in odd.select(toxicity(F.col("text"), fit_toxicity(odd, nobody))).collect()} == {True}


def test_aligned_similarity_matches_a_full_table():
    rng = random.Random(8)
    for _ in range(150):
        a = [rng.randint(0, 30) for _ in range(rng.randint(1, 40))]
        b = [x for x in a if rng.random() > 0.05] + [rng.randint(0, 30) for _ in range(rng.randint(0, 2))]
        table = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, j in np.ndindex(len(a), len(b)):
            table[i + 1, j + 1] = table[i, j] + 1 if a[i] == b[j] else max(table[i, j + 1], table[i + 1, j])
        true = table[-1, -1] / (len(a) + len(b) - table[-1, -1])
        found = aligned_similarity(np.array(a, np.uint64), np.array(b, np.uint64), 0.8)
        assert found == pytest.approx(true) if true >= 0.8 else found < 0.8


def test_outlines_part_texts_that_share_a_passage():
    rng = np.random.default_rng(5)
    for size in (12, 60, 600):
        source = rng.integers(0, 1 << 63, (300, size), np.uint64)
        near, far = source.copy(), source.copy()
        near[:, : size // 10] = rng.integers(0, 1 << 63, (300, size // 10), np.uint64)
        far[:, : size // 2] = rng.integers(0, 1 << 63, (300, size // 2), np.uint64)
        of = lambda texts: np.stack([outline(t) for t in texts])
        assert may_be_alike(of(source), of(near), 0.8).mean() > 0.995
        assert size < 60 or may_be_alike(of(source), of(far), 0.8).mean() < 0.05


def test_near_duplicates_match_all_pairs(spark, odd, none):
    rng, texts = random.Random(4), []
    passage = prose(60, 99)
    for g in range(40):
        source = prose(rng.randint(60, 300), g)
        texts.append(source)
        for _ in range(rng.randint(0, 6)):
            copy = list(source)
            for _ in range(rng.randint(0, len(source) // 40)):
                copy[rng.randrange(len(copy))] = "edited"
            texts.append(copy)
        texts.append([*prose(80, 500 + g), *passage, *prose(80, 600 + g)])
    shingles = [Shingler()(" ".join(t)) for t in texts]
    parent = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if aligned_similarity(shingles[a], shingles[b], 0.8) >= 0.8:
            low, high = sorted((parent[a], parent[b]))
            parent = [low if p == high else p for p in parent]
    docs = spark.createDataFrame([(i, " ".join(t).upper() if i % 2 else " ".join(t) + ".") for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r["doc_id"]: r["group_id"] for r in near_duplicate_groups(docs).collect()}
    assert sum(found[i] != p for i, p in enumerate(parent)) <= 2
    assert all(parent[i] == parent[g] for i, g in found.items())
    groups = {r["doc_id"]: r["group_id"] for r in near_duplicate_groups(odd).collect()}
    assert groups == {0: 0, 1: 0, 2: 0, 3: 3, 4: 4, 5: 5, 6: 6, 7: 7, 8: 3}
    left = drop_near_duplicates(odd)
    assert left.columns == odd.columns and sorted((r["doc_id"] is None, r["doc_id"]) for r in left.where("doc_id is not null").collect())[0] == (False, 0)
    assert drop_near_duplicates(none).count() == 0


@pytest.mark.parametrize("wide", [2048, 8])
def test_texts_that_share_sketches_meet_once(spark, monkeypatch, wide):
    rng = np.random.default_rng(5)
    sketches = rng.integers(0, 3, (60, 16))
    rows = [(i, 100, x.tolist(), [1] * 8) for i, x in enumerate(sketches)]
    seen = []
    monkeypatch.setattr(near_duplicates, "WIDE", wide)
    monkeypatch.setattr(near_duplicates, "pairs_between_components", lambda members, fits: seen.append((members.collect(), fits)) or spark.createDataFrame([], "a long, b long"))
    texts = spark.createDataFrame(rows, "doc_id long, shingles long, sketches array<long>, outline array<long>")
    near_duplicates.remaining_pairs(texts, spark.createDataFrame([], "id long, component long"), spark.createDataFrame([], "a long, b long"), 0.8)
    members, fits = seen[0]
    buckets: dict[int, list] = {}
    for m in members:
        buckets.setdefault(m["bucket"], []).append(m)
    pairs = [tuple(sorted((a["id"], b["id"]))) for found in buckets.values() for a, b in combinations(found, 2) if fits(np.array([a["traits"]]), np.array([b["traits"]]))[0]]
    assert sorted(pairs) == [(a, b) for a, b in combinations(range(60), 2) if (sketches[a] == sketches[b]).sum() >= 3]


def test_copies_of_letters_with_one_template_are_found(spark):
    rng = random.Random(2)

    def words(n: int) -> list[str]:
        return ["".join(rng.choice("bcdfghklmnprst") + rng.choice("aeiou") for _ in range(4)) for _ in range(n)]

    template, letters = words(300), []
    for _ in range(150):
        for copied in (True, False):
            letters.append([*template[:100], *words(17), *template[100:200], *words(17), *template[200:]])
            if copied:
                copy = list(letters[-1])
                for i in rng.sample(range(len(copy)), 6):
                    copy[i] = words(1)[0]
                letters.append(copy)
    shingles = [Shingler()(" ".join(t)) for t in letters]
    assert aligned_similarity(shingles[0], shingles[2], 0.7) < 0.8
    pairs = [i for i in range(0, len(letters), 3) if aligned_similarity(shingles[i], shingles[i + 1], 0.8) >= 0.8]
    groups = {r["doc_id"]: r["group_id"] for r in near_duplicate_groups(spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(letters)], "doc_id long, text string")).collect()}
    assert len(pairs) == 150 and [i for i in pairs if groups[i + 1] != groups[i]] == []


def test_repeated_lines(spark, odd, none):
    a, b, c = prose(40, 1), prose(40, 2), prose(40, 3)
    edited = [*a[:20], "changed", *a[21:]]
    line = " ".join
    texts = [line(a) + "\nshort line\n" + line(b), line(edited).upper() + "!\nshort line", line(c) + "\n" + line(c), None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert edit_similarity(a, edited) == pytest.approx(0.975)
    kept = {(r["doc_id"], r["line"]): r["kept"] for r in repeated_lines(docs).collect()}
    assert kept == {(0, 0): True, (0, 1): True, (0, 2): True, (1, 0): False, (1, 1): False, (2, 0): True, (2, 1): False}
    assert [r["text"] for r in drop_repeated_lines(docs).orderBy("doc_id").collect()] == [texts[0], "", line(c), None]
    found = drop_repeated_lines(odd)
    assert found.columns == odd.columns and found.count() == odd.count()
    assert {r["text"] for r in found.where("doc_id = 7").collect()} == {"and and and and and and"}
    assert drop_repeated_lines(none).count() == 0


def line_pairs_apart(spark, pairs: list[tuple[list[str], list[str]]]) -> int:
    """How many pairs of similar lines do not end in one group."""
    assert all(edit_similarity(a, b) >= 0.8 for a, b in pairs)
    docs = spark.createDataFrame([(i, " ".join(line)) for i, line in enumerate(x for pair in pairs for x in pair)], "doc_id long, text string")
    groups = {r["doc_id"]: r["group_id"] for r in repeated_lines(docs).collect()}
    return sum(groups[2 * i] != groups[2 * i + 1] for i in range(len(pairs)))


def test_long_similar_lines_are_grouped(spark):
    pairs = []
    for i in range(200):
        line = prose(100 + 100 * (i % 2), i)
        pairs.append((line, [f"edited{i}x{j}" if j % 10 == 3 else word for j, word in enumerate(line)]))
    assert line_pairs_apart(spark, pairs) <= 2


def test_similar_lines_of_one_template_are_grouped(spark):
    # Every line shares 15 of 20 words with all others, and 18 with its copy.
    template = prose(15, 1)
    pairs = []
    for i in range(1000):
        own = [f"own{i}x{j}" for j in range(5)]
        pairs.append(([*template, *own], [*template, *own[:3], f"edited{i}x3", f"edited{i}x4"]))
    assert line_pairs_apart(spark, pairs) == 0


def test_short_lines_are_grouped_if_equal(spark):
    texts = ["All rights reserved.\n\n---\nAll rights kept", "all rights reserved\n\n---\n版权所有", "版权所有"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kept = {(r["doc_id"], r["line"]): r["kept"] for r in repeated_lines(docs).collect()}
    assert kept == {(0, 0): True, (0, 3): True, (1, 0): False, (1, 3): True, (2, 0): False}
    assert [r["text"] for r in drop_repeated_lines(docs).orderBy("doc_id").collect()] == [texts[0], "\n---\n版权所有", ""]


def test_short_similar_lines_are_grouped(spark):
    pairs = [("all rights reserved worldwide", "all rights reserved worldwide today"), ("one two", "one three two"), ("mo mo", "mo mo mo")]
    pairs += [(" ".join(line), " ".join([*line[:k], "new", *line[k + 1 :]])) for k in range(5, 14) for line in [prose(2 * k, 70 + k)]]
    # Sentences of a script without blanks, with one sign changed.
    chinese = "".join(chr(0x4E00 + 7 * i) for i in range(61))
    pairs.append((chinese, chinese[:30] + "一" + chinese[31:]))
    assert line_pairs_apart(spark, [(WORD.findall(a), WORD.findall(b)) for a, b in pairs]) == 0


def test_leaked_items(spark, odd, none):
    items = [line for i in range(300) if (line := " ".join([*prose(20, i)[:14], "end.", *prose(9, 1000 + i)]).capitalize())]
    table = spark.createDataFrame([*enumerate(items), (900, None), (901, " "), (902, "...")], "item_id long, text string")
    around = [" ".join(prose(200, 5000 + i)) for i in range(6)]
    half = " ".join(items[7].split()[:12])
    texts = [f"{around[0]} {items[3].upper()} {around[1]} {items[299]}", around[2], f"{around[3]} {half} {around[4]}", items[5], None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    indexes = build_indexes(table)
    found = docs.select("doc_id", leaked_items(F.col("text"), indexes).alias("x")).collect()
    assert {r["doc_id"]: [x["item_id"] for x in r["x"]] for r in found} == {0: [3, 299], 1: [], 2: [], 3: [5], 4: []}
    assert {len(r[0]) for r in odd.select(leaked_items(F.col("text"), indexes)).collect()} == {0}
    assert none.select(leaked_items(F.col("text"), indexes)).count() == 0
    assert {len(r[0]) for r in docs.select(leaked_items(F.col("text"), build_indexes(table.limit(0)))).collect()} == {0}


def test_cosine_estimates_are_unbiased_and_bounded():
    rng = np.random.default_rng(6)
    a = _unit(rng.normal(size=(4000, 48)))
    b = _unit(a + rng.normal(size=a.shape) * rng.uniform(0, 0.4, (4000, 1)))
    estimate, error = cosine_estimate(rotate(a), *encode(rotate(b)))
    true = (a * b).sum(1)
    assert abs((estimate - true).mean()) < 0.005 and (np.abs(estimate - true) <= error).all()


def test_vector_links_match_all_pairs(spark):
    rng = np.random.default_rng(9)
    base = rng.normal(size=(60, 32))
    rows = [(i, (base[i % 60] + rng.normal(size=32) * rng.choice([0, 0.1, 0.2])).tolist(), i % 3) for i in range(900)]
    rows += [(2000 + i, rows[0][1], 0) for i in range(300)]
    bad = [(3000, None, 0), (3001, [0.0] * 32, 0), (3002, [float("nan")] * 32, 0), (3003, rows[0][1], None), (3004, [1.0, None], 0), (3005, [1.0, 2.0], 0), (3006, [], 0), (5, rows[5][1], 2)]
    table = spark.createDataFrame([*rows, *bad], "vec_id long, embedding array<double>, label int")
    found = link_vectors(table, block_rows=64).toPandas().set_index("vec_id")
    unit = _unit(np.array([r[1] for r in rows]))
    label = np.array([r[2] for r in rows])
    links = ((unit @ unit.T) >= 0.98) & (label[:, None] == label)
    ids = np.array([r[0] for r in rows])
    expected = links.sum(1) - 1
    assert np.abs(found.loc[ids].n_links.to_numpy() - expected).sum() <= 0.01 * expected.sum()
    assert len(found) == len(rows) + 7 and (found.loc[3000:3006].n_links == 0).all() and found.loc[3000:3006].kept.all()
    assert link_vectors(table.limit(0)).count() == 0
