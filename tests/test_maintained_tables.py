"""The maintained detail and offer tables: monthly merges, skipping, small rewrites. All documents are made up."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from cinelake.operators import detail_store as S
from cinelake.operators.localize import prefix_detector, prefix_translator
from cinelake.plans import audit, upkeep
from cinelake.plans.lake import AS_OF, Lake
from cinelake.sources.landed import detail_index

FETCHES = "fetch_id long, media_type string, id long, day string, status int, body string"


def log(spark, *fetches):
    """Fetches as (fetch_id, id, day, released, overview), or None for a failed one."""
    rows = [(n, "movie", i, day, 200, json.dumps({"release_date": released, "overview": text})) for n, i, day, released, text in fetches]
    return detail_index(spark.createDataFrame(rows, FETCHES).withColumn("fetched_at", F.col("day").cast("timestamp_ntz")).drop("day")).where("good")


@pytest.fixture
def path():
    return tempfile.mkdtemp(prefix="details-", dir="/tmp") + "/table"


def files(path):
    return {os.path.join(d, f) for d, _, names in os.walk(path) for f in names if f.endswith(".parquet")}


def test_merge_moves_titles_and_touches_few_partitions(spark, path):
    asked = []

    def translate(texts):
        asked.extend(r["text"] for r in texts.collect())
        return prefix_translator()(texts)

    def state():
        return {r["id"]: (r["year"], r["fetch_id"], r["overview_pt"], r["months"], r["texts_sent"]) for r in S.read_details(spark, path).collect()}

    first = log(spark, (1, 1, "2026-01-05", "2001-01-01", "plot"), (2, 2, "2026-01-05", "2002-01-01", "sea"), (3, 3, "2026-01-06", "2003-01-01", "sky"))
    S.merge_details(spark, path, first, prefix_detector(), translate)
    before = files(path)
    # Title 1 moves to another year with the same text, title 2 gets a new text; title 3 is not in the batch.
    second = log(spark, (4, 1, "2026-02-01", "2005-01-01", "plot"), (5, 2, "2026-02-02", "2002-01-01", "lake"))
    S.merge_details(spark, path, second, prefix_detector(), translate)
    assert state() == {1: ("2005", 4, "[PT] plot", 2, 1), 2: ("2002", 5, "[PT] lake", 2, 2), 3: ("2003", 3, "[PT] sky", 1, 1)}
    assert sorted(asked) == ["lake", "plot", "sea", "sky"]
    after = files(path)
    assert {f.split("year=")[1][:4] for f in before & after} == {"2003"} and not [f for f in after if "year=2001" in f]
    # Neither the same month again nor an older one changes a file.
    for batch in (second, first):
        assert S.merge_details(spark, path, batch, prefix_detector(), translate).isEmpty()
    assert files(path) == after and len(asked) == 4


def test_enrichment_skips_what_is_fresh(spark, sf0001):
    first = upkeep.enrich_year(spark, sf0001).collect()
    assert any(r["refreshed"] for r in first) or all(str(r["processed_date"]) >= "2026-07-01" for r in first)
    second = upkeep.enrich_year(spark, sf0001).collect()
    assert second and not any(r["refreshed"] for r in second)
    assert {(r["media_type"], r["id"], r["fetch_id"], r["overview_pt"]) for r in first} == {(r["media_type"], r["id"], r["fetch_id"], r["overview_pt"]) for r in second}
    assert all(r["refreshed"] for r in upkeep.enrich_year(spark, sf0001, force=True).collect())


def test_changed_titles_are_refreshed_in_place(spark, sf001):
    audit.apply_changes(spark, sf001).count()
    tables = upkeep.MaintainedTables(Lake(spark, sf001))
    before = files(tables.details_path.removeprefix("file:"))
    few = tables.details.limit(1).select(*S.TITLE).checkpoint()
    touched, missing = upkeep.refresh_changed(Lake(spark, sf001), few.unionByName(spark.createDataFrame([("movie", -5)], few.schema)), AS_OF)
    assert [tuple(r) for r in missing.collect()] == [("movie", -5)]
    years = {f"year={r['year']}" for r in touched.collect()}
    changed = before ^ files(tables.details_path.removeprefix("file:"))
    assert len(years) == 1 and changed and all(f.split("/")[-2] in years for f in changed)
    offers = tables.offers.join(tables.details.select(*S.TITLE, F.col("year").alias("released")), S.TITLE)
    assert offers.count() > 0 and offers.where("year != released").count() == 0


def test_backfill_sends_only_what_lacks_a_translation(spark, sf0001):
    asked = []

    def translate(texts):
        asked.extend(r["text"] for r in texts.collect())
        return prefix_translator()(texts)

    rows = upkeep.backfill_translations(spark, sf0001, translate=translate)
    titles = Lake(spark, sf0001).latest_details.where((F.col("year") >= upkeep.BACKFILL_FROM_YEAR) & (F.col("fetched_at") < "2026-07-16"))
    assert rows.count() >= titles.count() > 0 and not asked
    # A text that an earlier run could not translate is tried again, and counts another attempt.
    tables = upkeep.MaintainedTables(Lake(spark, sf0001))
    one = tables.details.where((F.col("year") >= upkeep.BACKFILL_FROM_YEAR) & (F.length("overview_en") > 0)).limit(1)
    failed = one.withColumn("overview_pt", F.col("overview_en")).withColumn("overview_needs_translation", F.lit(True)).withColumn("overview_translation_attempts", F.lit(1)).checkpoint()
    upkeep.incremental.upsert(spark, tables.details_path, failed, S.TITLE, S.PARTITION, failed.schema)
    key = failed.first()
    found = upkeep.backfill_translations(spark, sf0001, translate=translate).where((F.col("media_type") == key["media_type"]) & (F.col("id") == key["id"])).first()
    assert asked == [key["overview_en"]]
    assert (found["overview_pt"], found["overview_translation_attempts"], found["overview_needs_translation"]) == ("[PT] " + key["overview_en"], 2, False)


def test_documents_are_checked_once_whatever_the_number_of_months(spark, path):
    checked = spark.sparkContext.accumulator(0)

    def check(body):
        checked.add(1)
        return body is not None

    fetches = log(spark, *((n, n, f"2026-0{n}-05", "2001-01-01", f"plot {n}") for n in range(1, 4)))
    upkeep.merge_months(spark, path, fetches.where(F.udf(check, "boolean", useArrow=False).asNondeterministic()("body")))
    assert checked.value == 3
    assert {r["id"]: r["overview_pt"] for r in S.read_details(spark, path).collect()} == {n: f"[PT] plot {n}" for n in range(1, 4)}
