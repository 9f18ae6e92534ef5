"""Localized details, and the serving table built from them. All rows are made up."""

from __future__ import annotations

from cinelake.operators import localize as L
from cinelake.plans import serving
from cinelake.plans.lake import Lake

ROWS = "media_type string, id long, overview_en string, overview_pt string, tagline string, tagline_pt string, keywords string"


def test_only_new_texts_reach_the_translator(spark):
    asked = []

    def translate(texts):
        asked.extend(r["text"] for r in texts.collect())
        return L.prefix_translator()(texts)

    before = spark.createDataFrame([("movie", 1, "old plot", None, "line", None, "sea"), ("movie", 2, "plot", None, None, None, "sky")], ROWS)
    now = spark.createDataFrame(
        [("movie", 1, "new plot", None, "line", None, "sea"), ("movie", 2, "plot", "[PT] own", "sea", None, "sky, sun"), ("tv", 2, "", None, None, None, "sea")], ROWS
    )
    stored = L.localize_texts(before, L.prefix_detector(), L.prefix_translator())
    rows = {(r["media_type"], r["id"]): r for r in L.localize_texts(now, L.prefix_detector(), translate, stored).collect()}
    assert sorted(asked) == ["new plot", "sea", "sky, sun"]
    first, second, third = rows["movie", 1], rows["movie", 2], rows["tv", 2]
    assert (first["overview_pt"], first["tagline_pt"], first["keywords_pt"]) == ("[PT] new plot", "[PT] line", "[PT] sea")
    assert (first["overview_reused"], first["tagline_reused"], first["keywords_reused"]) == (False, True, True)
    assert (first["overview_translation_attempts"], first["tagline_translation_attempts"]) == (1, 0)
    assert (second["overview_pt"], second["tagline_pt"], second["keywords_pt"]) == ("[PT] own", "[PT] sea", "[PT] sky, sun")
    assert third["overview_pt"] is None and third["tagline_pt"] is None and third["keywords_pt"] == "[PT] sea"


def test_serving_table_is_localized(spark, sf001):
    rows = serving.build_unified(spark, sf001).collect()
    codes = {r["iso_3166_1"] for r in Lake(spark, sf001).countries.collect()}
    countries = [c for r in rows if r["production_countries"] for c in r["production_countries"].split(", ")]
    assert countries and not codes & set(countries)
    keywords = [r["keywords_pt"] for r in rows if r["keywords_pt"]]
    assert keywords and all(k.startswith("[PT] ") for k in keywords)
