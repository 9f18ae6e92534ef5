"""Jobs keep rows that are odd, late or large, and report only their own run. All records are made up."""

from __future__ import annotations

import json
import tempfile

import duckdb
from pyspark.sql import functions as F

from cinelake.operators.graph import connected_components
from cinelake.plans import audit
from cinelake.sources import sinks
from cinelake.sources.landed import current_pages, discover_records, is_json_object, parsed_pages

PAGES = "page_uid long, source_file string, feed string, media_type string, req_year string, region string, page int, status int, landed_at timestamp_ntz, body string"


def pages(spark, bodies, numbers=None):
    rows = [(i, "f", "discover", "movie", "2024", None, (numbers or range(1, 999))[i], 200, None, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, PAGES).withColumn("landed_at", F.expr("timestamp_ntz'2026-01-01' + make_interval(0, 0, 0, 0, page_uid)"))


def test_a_mistyped_field_costs_only_itself(spark):
    records = [{"id": 1, "title": "A", "vote_count": 12.5}, {"id": 2, "title": "B", "vote_count": 3, "genre_ids": "none"}, {"id": 3, "title": "C", "vote_count": 4}]
    found = {r["id"]: (r["title"], r["vote_count"]) for r in discover_records(pages(spark, [json.dumps({"results": records})])).collect()}
    assert found.keys() == {1, 2, 3} and found[3] == ("C", 4) and {t for t, _ in found.values()} == {"A", "B", "C"}


def test_text_after_an_object_is_no_object(spark):
    bodies = ['{"results": []}', '{"results": []} x', '{"results": []},{"a": 1}', '{"results": [', "[]", None]
    rows = parsed_pages(pages(spark, bodies), "discover").withColumn("object", is_json_object(F.col("body"))).orderBy("page_uid").collect()
    assert [r["good"] for r in rows] == [r["object"] for r in rows] == [True, False, False, False, False, False]


def test_pages_count_against_the_latest_total(spark):
    totals, numbers = [300, 300, 300, 150], [1, 120, 200, 2]
    table = pages(spark, [json.dumps({"total_pages": t, "results": []}) for t in totals], numbers)
    assert sorted(r["page"] for r in current_pages(table, "discover").collect()) == [1, 2, 120]


def test_long_chains_are_one_component(spark):
    n = 700
    nodes = spark.range(n + 1).selectExpr("'movie' as media_type", "id")
    edges = spark.range(n - 1).selectExpr("'movie' as media_type", "id as src", "id + 1 as dst")
    found = connected_components(nodes, edges).groupBy("component", "size").count().orderBy("component").collect()
    assert [tuple(r) for r in found] == [(0, n, n), (n, 1, 1)]


def test_each_week_reports_itself(spark, sf001):
    for day in ("2026-07-08", "2026-07-15"):
        found = audit.weekly_change_list(spark, sf001, as_of=day).collect()
        assert len(found) == len({r["media_type"] for r in found}) == 2 and len({r["start_date"] for r in found}) == 1


def test_files_are_in_order_after_many_input_tasks(spark):
    out = tempfile.mkdtemp(prefix="published-", dir="/tmp") + "/table"
    rows = spark.range(0, 4000, 1, 16).selectExpr("id % 2 as year", "hash(id) as popularity")
    assert sinks.publish(rows, out, ["year"], order=(F.col("popularity").desc(),)) == 4000
    files = duckdb.sql(f"select filename, list(popularity order by file_row_number) as p from read_parquet('{out}/*/*.parquet', filename=true, file_row_number=true) group by 1").fetchall()
    assert files and all(p == sorted(p, reverse=True) for _, p in files)
