"""Licence scan: a positional index of each notice's rarest words, looked up in whole files."""

from __future__ import annotations

import math
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Notice(NamedTuple):
    """A licence notice in lower case. ``key`` is the phrase a file must hold for the label; for a phrase it is all of it."""

    label: str
    text: str
    key: str


#: Short names of licences; every place counts.
PHRASES = [
    Notice("gpl", "gnu general public license", "gnu general public license"),
    Notice("apache", "apache license", "apache license"),
    Notice("cc-by", "cc by", "cc by"),
    Notice("mit", "mit license", "mit license"),
]

#: Opening sentences of public licences and of their standard file headers.
NOTICES = [
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", "permission is hereby granted free of charge"),
    Notice("apache", "you may not use this file except in compliance with the license you may obtain a copy of the license at", "except in compliance with the license"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met", "redistribution and use in source and binary forms"),
    Notice("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license", "free software you can redistribute it"),
    Notice("mpl", "this source code form is subject to the terms of the mozilla public license", "mozilla public license"),
    Notice("cc-by-nc", "licensed under cc by nc", "cc by nc"),
    Notice("cc-by-sa", "licensed under cc by sa", "cc by sa"),
]

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """Words in lower case: runs of ASCII letters and digits and of all other characters beyond ASCII."""
    return F.array_remove(F.split(F.translate(F.coalesce(text.cast("string"), F.lit("")), UPPER, LOWER), BETWEEN_WORDS), "")


def word_weights(docs: DataFrame, vocabulary: list[str], text_col: str = "text") -> dict[str, float]:
    """Inverse document frequency of each word of the notices over all files; one number a word reaches the driver."""
    held = F.array_distinct(F.filter(words_of(docs[text_col]), lambda w: w.isin(vocabulary)))
    # A null entry stands for the file itself, so that one pass counts words and files.
    counts = docs.select(F.explode(F.concat(held, F.array(F.lit(None).cast("string")))).alias("word")).groupBy("word").count().collect()
    files = {r["word"]: r["count"] for r in counts}
    return {w: math.log((files.get(None, 0) + 1) / (files.get(w, 0) + 0.5)) for w in vocabulary}


def _less(by: int, place: Column) -> Column:
    return place - by


def scan_licenses(docs: DataFrame, text_col: str = "text", phrases: list[Notice] = PHRASES, notices: list[Notice] = NOTICES, rare_words: int = 4, least_share: float = 0.75) -> DataFrame:
    """Adds to each row ``n_words``, ``places`` (``label, start`` of every phrase), ``notice_labels`` and ``license_score``.

    Each notice is indexed by its words with the highest inverse document frequency and their positions: one word for
    a phrase, ``rare_words`` for a longer notice. In a file, every occurrence of an indexed word votes for the notice
    to begin at its own position less the word's. At each such place a phrase must stand word by word. A notice must
    have ``least_share`` of its indexed weight at one place, and the file must hold its key phrase there. Each file is
    scanned by itself, without a shuffle. The score is 1 with a phrase, else the best share of a notice, else 0.
    A null or empty text has no words, no places and score 0.
    """
    weight = word_weights(docs, sorted({w for n in [*phrases, *notices] for w in n.text.split()}), text_col)
    postings = []
    for notice in [*phrases, *notices]:
        words = notice.text.split()
        rare = sorted(set(words), key=lambda w: (-weight[w], w))[: 1 if notice in phrases else rare_words]
        postings.append([(w, [i for i, x in enumerate(words) if x == w]) for w in rare])
    indexed = sorted({w for p in postings for w, _ in p})

    def starts(word: str, at: list[int]) -> Column:
        """Places at which a notice would begin, by the occurrences of one of its words."""
        found = F.filter("_hits", lambda h: h["word"] == word)
        return F.flatten(F.array(*[F.transform(F.transform(found, lambda h: h["at"]), partial(_less, i)) for i in at]))

    def stands(phrase: str, start: Column) -> Column:
        words = phrase.split()
        return (start >= 0) & (F.slice("_words", F.greatest(start, F.lit(0)) + 1, F.lit(len(words))) == F.array(*map(F.lit, words)))

    def places(notice: Notice, posting: list) -> Column:
        (word, at), = posting
        return F.transform(F.filter(starts(word, at), lambda s: stands(notice.text, s)), lambda s: F.struct(F.lit(notice.label).alias("label"), s.cast("long").alias("start")))

    def share(notice: Notice, posting: list) -> Column:
        votes = [(starts(w, at), weight[w]) for w, at in posting]
        total = sum(w for _, w in votes) or 1.0
        key = notice.text.split()
        offset = next(i for i in range(len(key)) if " ".join(key[i:]).startswith(notice.key))
        begins = F.filter(F.array_distinct(F.flatten(F.array(*[s for s, _ in votes]))), lambda s: stands(notice.key, s + offset))
        return F.array_max(F.transform(begins, lambda b: sum((F.array_contains(s, b).cast("double") * (w / total) for s, w in votes), F.lit(0.0))))

    own = "_words", "_hits", "_shares"
    out = docs.withColumn("_words", words_of(docs[text_col]))
    hits = F.filter(F.transform("_words", lambda w, i: F.when(w.isin(indexed), F.struct(w.alias("word"), i.alias("at")))), lambda h: h.isNotNull())
    out = out.withColumns({"n_words": F.size("_words").cast("long"), "_hits": hits})
    shares = [F.struct(F.lit(n.label).alias("label"), F.coalesce(share(n, p), F.lit(0.0)).alias("share")) for n, p in zip(notices, postings[len(phrases) :], strict=True)]
    found = F.size("_hits") > 0
    out = out.withColumns({
        "places": F.when(found, F.concat(*[places(n, p) for n, p in zip(phrases, postings, strict=False)])).otherwise(F.array().cast("array<struct<label:string,start:bigint>>")),
        "_shares": F.when(found, F.filter(F.array(*shares), lambda s: s["share"] >= least_share)).otherwise(F.array().cast("array<struct<label:string,share:double>>")),
    })
    best = F.when(F.size("places") > 0, F.lit(1.0)).otherwise(F.coalesce(F.array_max(F.transform("_shares", lambda s: F.least(s["share"], F.lit(1.0)))), F.lit(0.0)))
    return out.withColumns({"notice_labels": F.array_distinct(F.transform("_shares", lambda s: s["label"])), "license_score": best}).drop(*own)
