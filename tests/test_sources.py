"""Raw landing readers and the keyed fetch helper, on small files and rows the tests write."""

from __future__ import annotations

import json
import os
import tempfile

from pyspark.sql import functions as F

from cinelake.operators.ingest import fetch_by_key
from cinelake.schemas import TITLE_RECORD
from cinelake.sources.landed import current_pages, detail_index, read_change_feed, read_json_dimension, read_json_pages


def test_read_json_pages_and_dimensions(spark):
    root = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    year = os.path.join(root, "ano=2020")
    os.makedirs(year)
    with open(os.path.join(year, "pagina_001.json"), "w", encoding="utf-8") as f:
        json.dump([{"id": 1, "title": "Um"}, {"id": 2, "title": "Dois, três"}], f)
    with open(os.path.join(year, "pagina_002.json"), "w", encoding="utf-8") as f:
        f.write('[{"id": 3, "title": "trunc')
    rows = read_json_pages(spark, year, TITLE_RECORD, "2020").select("position", "id", "title", "year").collect()
    assert sorted(tuple(r) for r in rows) == [(0, 1, "Um", "2020"), (1, 2, "Dois, três", "2020")]
    dim = os.path.join(root, "genres.json")
    with open(dim, "w", encoding="utf-8") as f:
        json.dump([{"id": 28, "name": "Ação"}, {"id": 35, "name": None}], f)
    assert read_json_dimension(spark, dim, "id int, name string").count() == 2


def test_change_feed_and_current_pages(spark, sf001):
    root = tempfile.mkdtemp(prefix="changes-", dir="/tmp")
    with open(os.path.join(root, "movie.json"), "w", encoding="utf-8") as f:
        f.write(json.dumps({"content_type": "movie", "start_date": "2026-07-08", "end_date": "2026-07-14", "ids": [3, None, 1]}) + "\n")
    got = sorted(r.id for r in read_change_feed(spark, root).collect())
    assert got == [1, 3]
    pages = spark.read.parquet(f"{sf001}/title_pages.parquet")
    kept = current_pages(pages, "discover", max_pages=1)
    assert kept.where(F.col("page") > 1).count() == 0


def test_fetch_by_key_isolates_failures(spark):
    keys = spark.createDataFrame([(i,) for i in [1, 2, 2, 3]], "id long")

    def fetch(k):
        if k == 2:
            raise ValueError("upstream said no")  # a failure made up for the test
        return json.dumps({"id": k})

    got = {r.id: (r.payload, r.error) for r in fetch_by_key(keys, "id", fetch, 2).collect()}
    assert set(got) == {1, 2, 3}
    assert got[1][0] == '{"id": 1}' and got[1][1] is None
    assert got[2][0] is None and "upstream said no" in got[2][1]


def test_backfill_marks_units_only_after_success(spark, sf001):
    from cinelake.plans.maintenance import LEDGER_SCHEMA, pending_units, run_backfill

    path = os.path.join(tempfile.mkdtemp(prefix="ledger-", dir="/tmp"), "marks")
    spark.createDataFrame([("details", 2024, 2026, ["movie:2026", "movie:2026"], None), ("other", 2000, 2026, ["tv:2000"], None)], LEDGER_SCHEMA).write.parquet(path)
    calls = []

    def flaky(unit):
        calls.append(unit)
        if unit == "movie:2025":
            raise RuntimeError("write failed")  # a failure made up for the test

    first = run_backfill(spark, path, "details", 2024, 2026, flaky)
    assert calls == ["tv:2026", "movie:2025", "tv:2025", "movie:2024", "tv:2024"]
    assert first == {"done": ["tv:2026", "tv:2025", "movie:2024", "tv:2024"], "failed": ["movie:2025"]}
    marks = spark.read.parquet(path)
    assert [r.unit for r in pending_units(marks, "details", 2024, 2026).collect()] == ["movie:2025"]
    second = run_backfill(spark, path, "details", 2024, 2026, lambda unit: None)
    assert second == {"done": ["movie:2025"], "failed": []}
    left = {r.job for r in spark.read.parquet(path).collect()}
    assert left == {"other"}


def test_filters_on_a_document_do_not_parse_it_again(spark):
    one = spark.range(1).selectExpr("id AS fetch_id", "'movie' AS media_type", "id", "timestamp_ntz '2026-01-01' AS fetched_at", "200 AS status", "concat('{\"release_date\": \"200', id, '\"}') AS body")
    dated = detail_index(one).where(F.col("good") & (F.length("date_text") > 0))
    assert dated._jdf.queryExecution().optimizedPlan().toString().count("from_json") == 1
    assert [r["date_text"] for r in dated.collect()] == ["2000"]
