"""Language identification on made-up languages, each with syllables of its own."""

from __future__ import annotations

import random

import numpy as np

from cinelake.llm.languages import codewords, fit_languages, language, ngram_counts

SYLLABLES = {"aa": "ba ko ri tu", "bb": "sen mol té ri", "cc": "schi wo ko lau", "dd": "я мы то ко", "ee": "天 地 人 日", "ff": "zi pe té ga"}


def sentence(name: str, words: int, rng: random.Random) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[name].split(), k=rng.randint(1, 4))) for _ in range(words))


def test_codewords_differ_in_many_bits():
    for n in range(2, 40):
        code = codewords(n)
        apart = (code[:, None] != code[None]).sum(2)[~np.eye(n, dtype=bool)]
        assert apart.min() >= (2 ** (n - 2) if n <= 5 else 5)


def test_long_texts_are_counted_whole():
    text = "Ab, c  d! " * 50
    assert (ngram_counts([text], 512, piece=100) == 5 * ngram_counts([text[:100]], 512)).all()
    assert ngram_counts(["AB cd"], 512).sum() == len(" ab cd ") * 3 - 3


def test_held_out_accuracy_and_odd_texts(spark):
    rng = random.Random(2)
    rows = [(i, sentence(name, rng.randint(3, 60), rng), name) for i in range(1200) for name in [list(SYLLABLES)[min(i % 8, 5)]]]
    kinds = "doc_id long, text string, lang string"
    odd = [(2000, None, "aa"), (2001, "", "aa"), (2002, "12 + 3 !?", "aa"), (2003, sentence("bb", 200_000, rng), None), (2003, "ba", None)]
    docs = spark.createDataFrame(rows + odd, kinds).repartition(3)
    model = fit_languages(docs.where("doc_id % 3 != 1"), sample=600)
    assert model.names == list(SYLLABLES)
    found = docs.select("doc_id", "lang", language(docs["text"], model).alias("found")).select("doc_id", "lang", "found.*").toPandas()
    tested = found[(found.doc_id % 3 == 1) & (found.doc_id < 2000)]
    assert (tested.lang == tested.language).mean() > 0.97 and found.score.between(0, 1).all()
    assert set(found[found.doc_id.isin([2000, 2001, 2002])].language) == {"und"}
    assert "bb" in set(found[found.doc_id == 2003].language) and len(found) == len(rows) + len(odd)
    # Half of each of two languages: a close call.
    mixed = spark.createDataFrame([(i, sentence("aa", 20, rng) + " " + sentence("ff", 20, rng), None) for i in range(40)], kinds)
    assert mixed.select(language(mixed["text"], model).alias("f")).where("f.score < 0.99").count() > 0


def test_without_languages(spark):
    docs = spark.createDataFrame([(1, "ba ko", None), (2, "", "aa")], "doc_id long, text string, lang string")
    assert fit_languages(docs) is None
    assert {r[0] for r in docs.select(language(docs["text"], None)["language"]).collect()} == {"und"}
    one = fit_languages(docs.withColumn("lang", docs["doc_id"].cast("string")))
    assert docs.select(language(docs["text"], one).alias("f")).where("f.language = '1' and f.score = 1").count() == 1
