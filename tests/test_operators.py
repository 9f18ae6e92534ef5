"""Operator behaviour on small rows built by the tests, including odd rows."""

from __future__ import annotations

import json
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from cinelake.functions import nested as N
from cinelake.functions.language import detect_language
from cinelake.functions.names import canonical_name
from cinelake.operators import localize as L
from cinelake.operators.offers import explode_offers
from cinelake.operators.similarity import near_duplicates
from cinelake.plans.audit import table_quality


def test_canonical_provider_names(spark):
    names = ["Netflix Standard with Ads", "Disney Plus Premium", "Adrenalina Pura Amazon channel", "Paramount Plus Premium",
             "MGM Plus Amazon Channel", "  Claro video ", "Paramount", "Globoplay Premium with Ads"]
    df = spark.createDataFrame([(n,) for n in names], "provider_name string")
    got = [r[0] for r in df.select(canonical_name("provider_name")).collect()]
    assert got == ["Netflix", "Disney", "Adrenalina Pura", "Paramount+", "MGM+", "Claro Video", "Paramount+", "Globoplay Premium"]


DOC = "struct<credits: struct<cast: array<struct<name: string, `order`: int>>, crew: array<struct<name: string, job: string>>>, recs: array<struct<id: bigint, title: string, name: string>>, seasons: array<struct<season_number: int, air_date: string, episode_count: int, name: string>>>"


def _doc(spark, d):
    return spark.createDataFrame([(json.dumps(d),)], "body string").select(F.from_json("body", DOC).alias("doc"), F.lit("movie").alias("media_type"))


def test_nested_lists(spark):
    d = {
        "credits": {
            "cast": [{"name": "B", "order": 2}, {"name": "A", "order": 0}, {"name": "", "order": 1}, {"name": "C"}],
            "crew": [{"name": "P1", "job": "Producer"}, {"name": "P1", "job": "Executive Producer"}, {"name": "P2", "job": "Producer"},
                     {"name": "P3", "job": "Producer"}, {"name": "P4", "job": "Producer"}],
        },
        "recs": [{"id": i, "title": f"t{i}"} for i in range(15)],
        "seasons": [{"season_number": 1, "air_date": "2020-01-01", "episode_count": 10, "name": "S1"}, {"season_number": 2, "name": "S2"}],
    }
    row = _doc(spark, d).select(
        N.top_cast("doc.credits.cast").alias("cast"),
        N.distinct_names("doc.credits.crew", ["Producer", "Executive Producer"], 3).alias("producers"),
        F.expr(N.related_sql("doc.recs", "media_type", 3)).alias("rel"),
        *[v.alias(k) for k, v in N.season_lists("doc.seasons").items()],
    ).first()
    assert row["cast"] == "A, B, C"
    assert row["producers"] == "P1, P2, P3"
    assert [r["id"] for r in row["rel"]] == [0, 1, 2]
    assert row["season_air_dates"] == "2020-01-01, "
    assert row["season_episode_counts"] == "10, "


def test_related_items_drop_missing_ids_after_slicing(spark):
    d = {"recs": [{"title": "no id"}, {"id": 5, "title": "x"}]}
    row = _doc(spark, d).select(F.expr(N.related_sql("doc.recs", "media_type", 1)).alias("rel")).first()
    assert row["rel"] == []


def _offer_log(spark, rows):
    return spark.createDataFrame(rows, "fetch_id bigint, media_type string, id bigint, fetched_at timestamp_ntz, status int, body string")


def test_explode_offers_latest_good_fetch_only(spark):
    t0 = datetime(2026, 1, 1)
    named = {"id": 1, "results": {"BR": {"flatrate": [{"provider_id": 8, "provider_name": "Northreel"}, {"provider_id": 9, "provider_name": None}],
                                           "rent": [{"provider_id": 8, "provider_name": "Northreel"}, {"provider_id": 8, "provider_name": "Northreel"}]}}}
    log = _offer_log(spark, [
        (1, "movie", 1, t0, 200, json.dumps(named)),
        (2, "movie", 1, t0 - timedelta(days=3), 200, json.dumps({"id": 1, "results": {"BR": {"buy": [{"provider_id": 3, "provider_name": "Old"}]}}})),
        (3, "movie", 1, t0 + timedelta(days=1), 500, None),
        (4, "movie", 2, t0, 200, json.dumps({"id": 2, "results": {"US": {"flatrate": [{"provider_id": 1, "provider_name": "X"}]}}})),
        (5, "tv", 1, t0, 200, '{"id": 1, "results": {"BR": {"flatrate": [{"provider_id": 1'),
    ])
    rows = sorted((r.media_type, r.id, r.provider_type, r.provider_id) for r in explode_offers(log).collect())
    assert rows == [("movie", 1, "flatrate", 8), ("movie", 1, "rent", 8)]


def test_budget_skips_oversized_rows(spark):
    df = spark.createDataFrame([("a", 1, 4), ("a", 2, 3), ("a", 3, 1), ("b", 1, 5), ("b", 2, 2), ("c", 1, 9)], "s string, k int, cost int")
    got = sorted((r.s, r.k, r.remaining) for r in L.within_budget(df, "s", "k", "cost", 5).collect())
    assert got == [("a", 1, 1), ("a", 3, 0), ("b", 1, 0)]


def test_budget_matches_sequential_scan(spark):
    import random

    rnd = random.Random(7)
    rows = [("m", i, rnd.randint(1, 40)) for i in range(400)]
    got = {(r.k, r.remaining) for r in L.within_budget(spark.createDataFrame(rows, "s string, k int, cost int"), "s", "k", "cost", 300).collect()}
    remaining, want = 300, set()
    for _, k, c in rows:
        if c <= remaining:
            remaining -= c
            want.add((k, remaining))
    assert got == want


def test_translation_state_transitions(spark):
    df = spark.createDataFrame(
        [(1, "[PT] já em português", None, 0), (2, "hello", None, 3), (3, "hello", None, 0), (4, "", None, 0), (5, "hi", "[PT] oi", 1)],
        "id int, source string, target string, attempts int",
    )
    calls = []

    def translator(texts):
        calls.append(1)
        return texts.select("text", F.concat(F.lit("[PT] "), "text").alias("translated"))

    out = {r.id: r for r in L.resolve_translation(df, "source", "target", L.prefix_detector(), translator).collect()}
    assert out[1].target == "[PT] já em português" and out[1].attempts == 0 and not out[1].eligible
    assert out[2].target is None and out[2].attempts == 3 and out[2].needs_translation and not out[2].eligible
    assert out[3].target == "[PT] hello" and out[3].attempts == 1 and not out[3].needs_translation
    assert out[4].target is None and not out[4].eligible
    assert out[5].target == "[PT] oi" and out[5].attempts == 1


def test_reuse_translation(spark):
    prev = spark.createDataFrame([(1, "same", "[PT] same"), (2, "old", "[PT] old"), (3, "x", "")], "id int, source string, target string")
    cur = spark.createDataFrame([(1, "same", None), (2, "new", None), (3, "x", None), (4, "t", "kept")], "id int, source string, target string")
    out = {r.id: (r.target, r.reused) for r in L.reuse_translation(cur, prev, ["id"], "source", "target").collect()}
    assert out == {1: ("[PT] same", True), 2: (None, False), 3: (None, False), 4: ("kept", False)}


def test_detect_language_blank_is_null(spark):
    df = spark.createDataFrame([("the man and his dog in the house",), ("   ",), (None,), ("o homem e a sua casa não",), ("ナタン キタナ no wa",)], "t string")
    got = [r[0] for r in df.select(detect_language("t")).collect()]
    assert got == ["en", None, None, "pt", "ja"]


def test_near_duplicates_against_brute_force(spark):
    import random

    rnd = random.Random(3)
    vocab = [f"w{i}" for i in range(60)]
    texts = []
    for i in range(40):
        base = [rnd.choice(vocab) for _ in range(30)]
        texts.append((i, " ".join(base)))
        if i % 4 == 0:
            near = list(base)
            near[-1] = "zz"
            texts.append((100 + i, " ".join(near)))
    texts.append((500, "too short text"))
    df = spark.createDataFrame([("movie", k, t) for k, t in texts], "media_type string, id int, text string")
    got = {(r.id_a, r.id_b) for r in near_duplicates(df, ["media_type", "id"], "text", 0.8).collect()}

    def sh(t):
        w = t.lower().split()
        return {" ".join(w[i:i + 3]) for i in range(len(w) - 2)}

    want = set()
    for a, ta in texts:
        for b, tb in texts:
            if a < b and len(ta.split()) >= 10 and len(tb.split()) >= 10:
                sa, sb = sh(ta), sh(tb)
                if len(sa & sb) / len(sa | sb) >= 0.8:
                    want.add((a, b))
    assert got <= want
    assert len(got) >= 0.9 * len(want)


def test_display_labels(spark):
    from cinelake.functions import display as D

    rows = [
        ("movie", 146, None, None, None, "1980-05-23"),
        ("movie", 45, None, None, None, "1980"),
        ("tv", None, 2, 20, None, "2027-06-15"),
        ("tv", None, 3, 36, 45, "2026-09"),
        ("movie", 0, None, None, None, "2026-01-01"),
    ]
    df = spark.createDataFrame(rows, "media_type string, runtime_minutes int, number_of_seasons int, number_of_episodes int, episode_runtime_minutes int, air_date string")
    got = df.select(
        D.duration_label().alias("d"),
        F.expr(D.month_label_sql("air_date")).alias("m"),
        F.expr(D.adaptive_date_sql("air_date", "2026-01-01")).alias("a"),
        F.expr(D.is_upcoming_sql("air_date", "2026-01-01")).alias("u"),
    ).collect()
    assert [r.d for r in got] == ["2h 26min (146min)", "45min", "2 temp · 20 ep", "3 temp · 36 ep · ~45 min/ep", None]
    assert [r.m for r in got] == ["Mai de 1980", None, "Jun de 2027", "Set de 2026", "Jan de 2026"]
    assert [r.a for r in got] == ["Mai de 1980", None, "Jun de 2027", None, "01/01"]
    assert [r.u for r in got] == [False, False, True, False, False]


def test_merged_providers_and_priority(spark):
    from cinelake.functions import display as D

    df = spark.createDataFrame(
        [("Northreel, Lumora", "a.png, b.png", "lumora, Cinebra", "c.png")],
        "streaming_providers string, streaming_provider_logos string, rent_buy_providers string, rent_buy_provider_logos string",
    )
    row = df.select(F.expr(D.merged_providers_sql()).alias("p")).first()
    assert [(p.name, p.logo) for p in row.p] == [("Northreel", "a.png"), ("Lumora", "b.png"), ("Cinebra", "")]
    items = spark.createDataFrame([(["Drama", "Comédia", "Ação", "comédia romântica"], ["comédia"])], "items array<string>, terms array<string>")
    assert items.select(F.expr(D.prioritize_sql("items", "terms", 3))).first()[0] == ["Comédia", "comédia romântica", "Drama"]


def test_fallback_budget_reaches_only_what_fits(spark):
    texts = spark.createDataFrame([(1, "Hello"), (2, "Hi"), (3, "Olá")], "k int, text string")

    def primary(df):
        # A backend that only knows one word; made up for the test.
        return df.select("text", F.when(F.col("text") == "Olá", F.lit("[PT] Olá")).otherwise(F.col("text")).alias("translated"))

    sent = []

    def fallback(df):
        sent.extend(r.text for r in df.collect())
        return df.select("text", F.concat(F.lit("[PT] "), "text").alias("translated"))

    out = {r.text: (r.translated, r.backend) for r in L.with_fallback(texts, "k", primary, fallback, budget=5).collect()}
    assert sent == ["Hello"]
    assert out == {"Hello": ("[PT] Hello", "fallback"), "Hi": ("Hi", "none"), "Olá": ("[PT] Olá", "primary")}
