"""Offer runs against a plain scan, resumed backfills, and streams with late rows, replays and idle users. All rows are made up."""

from __future__ import annotations

import json
import random
import tempfile
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from cinelake.operators import history
from cinelake.plans import backfill
from cinelake.plans.lake import Lake
from cinelake.plans.maintenance import LEDGER_SCHEMA, run_backfill
from cinelake.sources import sinks
from cinelake.sources.landed import detail_index, offer_index
from cinelake.streaming import jobs
from cinelake.streaming.refresh import ChangeRefresh

START = datetime(2026, 1, 1)


@pytest.mark.parametrize("block", [3, 1024])
def test_runs_equal_a_plain_scan(spark, monkeypatch, block):
    monkeypatch.setattr(history, "BLOCK", block)
    rng = random.Random(6)
    # Title 1 has most of the checks, several at one instant; items include a null one.
    checks = [(uid, 1 if uid % 3 else uid % 7, START + timedelta(minutes=17 * (uid // 2))) for uid in range(300)]
    lists = {uid: [(item, f"name {uid // 40}") for item in (None, 8, 9) if rng.random() < 0.8] for uid, _, _ in checks}
    table = spark.createDataFrame(checks, "uid long, key long, at timestamp_ntz").repartition(4)
    numbered = history.numbered_checks(table, ["key"], "at", "uid").checkpoint()
    items = spark.createDataFrame([(u, i, n) for u, found in lists.items() for i, n in found], "uid long, item int, name string")
    runs = history.listing_runs(numbered, numbered.join(items, "uid"), ["key"], ["item"], "at", "name")
    want = set()
    for key in {k for _, k, _ in checks}:
        of_key = sorted((at, uid) for uid, k, at in checks if k == key)
        for item in (None, 8, 9):
            run, number = [], 0
            for i, (at, uid) in enumerate([*of_key, (None, None)]):
                name = dict(lists.get(uid, [])).get(item)
                if name:
                    run.append((at, name))
                elif run:
                    number += 1
                    want.add((key, item, number, run[0][0], run[-1][0], at, len(run), run[-1][1]))
                    run = []
    assert {tuple(r) for r in runs.collect()} == want and runs.count() == len(want)


def test_backfill_removes_leftovers_and_resumes(spark):
    kind = "page_uid long, source_file string, feed string, media_type string, req_year string, region string, page int, status int, landed_at timestamp_ntz, body string"

    def page(uid, year, number, total, *ids):
        body = json.dumps({"page": number, "total_pages": total, "results": [{"id": i, "title": f"t{i}"} for i in ids]})
        return (uid, "f", "discover", "movie", year, None, number, 200, START + timedelta(days=uid), body)

    lake = Lake(spark, "made-up")
    root = tempfile.mkdtemp(prefix="backfill-", dir="/tmp")
    first = [page(1, "2024", 1, 2, 1, 2), page(2, "2024", 2, 2, 2, 3), page(3, "2025", 1, 1, 4)]
    lake._tables["title_pages"] = spark.createDataFrame(first, kind)
    job = backfill.DiscoverBackfill(lake, root, "backfill_test")
    fail = {"movie:2025"}

    def write(*units):
        if fail & set(units):
            raise OSError("no space")  # a failure made up for the test
        return job.write(*units)

    assert run_backfill(spark, f"{root}/marks", "discover", 2024, 2025, write, together=4) == {"done": ["movie:2024"], "failed": ["movie:2025", "tv:2025", "tv:2024"]}
    assert {tuple(r) for r in job.sizes().collect()} == {("movie:2024", 2, 3)}
    assert [r["completed"] for r in sinks.read_or_empty(spark, f"{root}/marks", LEDGER_SCHEMA).collect()] == [["movie:2024"]]
    # The listing has become shorter; only what is pending runs again, so the finished year keeps its pages.
    fail.clear()
    job.pages = spark.createDataFrame([*first, page(9, "2024", 1, 1, 7)], kind)
    assert run_backfill(spark, f"{root}/marks", "discover", 2024, 2025, write, together=4)["done"] == ["movie:2025"]
    assert {tuple(r) for r in job.sizes().collect()} == {("movie:2024", 2, 3), ("movie:2025", 1, 1)}
    job.write("movie:2024")
    assert {tuple(r) for r in job.sizes().collect()} == {("movie:2024", 1, 1), ("movie:2025", 1, 1)}
    assert {r["id"] for r in spark.newSession().table("backfill_test").collect()} == {7, 4}


LOG = "request_id long, user_id long, ts timestamp_ntz, action string"


def land(spark, root, number, rows):
    spark.createDataFrame([(i, user, START + timedelta(hours=h), "search") for i, user, h in rows], LOG).coalesce(1).write.parquet(f"{root}/landing/slice={number}")


def test_late_rows_count_and_final_hours_come_once(spark):
    root = tempfile.mkdtemp(prefix="activity-", dir="/tmp")
    schema = spark.createDataFrame([], LOG).schema
    for n, rows in enumerate([[(1, 7, 0), (2, 7, 1)], [(3, 7, 9)], [(4, 7, 0), (5, 8, 0), (6, 7, 9)], [(7, 7, 20)]]):
        land(spark, root, n, rows)
        found = jobs.stream_search_activity(spark, f"{root}/landing", schema, f"{root}/state")
    counts = {(r["user_id"], (r["hour"] - START).total_seconds() / 3600): r["requests"] for r in found.collect()}
    assert counts == {(7, 0): 2, (7, 1): 1, (8, 0): 1, (7, 9): 2, (7, 20): 1}
    emitted = spark.read.parquet(f"{root}/state/out").where("user_id = 7").groupBy("hour").count().collect()
    assert sorted(r["count"] for r in emitted) == [1, 1, 2]


def test_idle_users_are_forgotten(spark):
    root = tempfile.mkdtemp(prefix="quota-", dir="/tmp")
    schema = spark.createDataFrame([], LOG).schema
    users = []
    for n, rows in enumerate([[(i, i, 0) for i in range(20)], [(100, 1, 5)], [(101, 1, 9)], [(102, 1, 13)]]):
        land(spark, root, n, rows)
        stream = jobs.admission_stream(jobs.file_stream(spark, f"{root}/landing", schema), 3600, 15)
        done = jobs.run(stream, f"{root}/out", f"{root}/checkpoint", mode="append")
        users.append(done.lastProgress["stateOperators"][0]["numRowsTotal"])
    assert users[0] == 20 and users[-1] <= 1
    assert spark.read.parquet(f"{root}/out").where("admitted").count() == 23


def test_replayed_changes_do_nothing(spark):
    def fetches(kind, *rows):
        return spark.createDataFrame([(n, "movie", i, START + timedelta(days=d), 200, json.dumps(kind(d))) for n, i, d in rows], "fetch_id long, media_type string, id long, fetched_at timestamp_ntz, status int, body string")

    details = detail_index(fetches(lambda d: {"release_date": "2001-01-01", "overview": f"day {d}"}, (1, 1, 1), (2, 1, 5), (3, 2, 9))).where("good")
    offers = offer_index(fetches(lambda d: {"results": {"BR": {"rent": [{"provider_id": p, "provider_name": "P"} for p in range(d)]}}}, (1, 1, 2), (2, 1, 8))).where("good")
    catalog = spark.createDataFrame([("movie", 1), ("movie", 2)], "media_type string, id long")
    job = ChangeRefresh(spark, tempfile.mkdtemp(prefix="refresh-", dir="/tmp") + "/state", catalog, details, offers)

    def changes(*rows):
        return spark.createDataFrame([("movie", i, START + timedelta(days=d)) for i, d in rows], "media_type string, id long, seen_at timestamp_ntz")

    def state():
        return {(r["id"], r["fetch_id"], r["offers"], (r["last_seen"] - START).days) for r in job.titles().collect()}

    job.apply(changes((1, 3), (2, 3), (5, 3), (None, 3)), 0)
    assert state() == {(1, 1, 2, 3)}
    assert [tuple(r)[1] for r in spark.read.parquet(f"{job.root}/unknown").select("media_type", "id").collect()] == [5]
    assert [tuple(r)[1] for r in spark.read.parquet(f"{job.root}/without_details").select("media_type", "id").collect()] == [2]
    job.apply(changes((1, 9)), 1)
    after = {(1, 2, 8, 9)}
    assert state() == after
    # The same batch again, and a late one that was seen before the last.
    job.apply(changes((1, 9)), 1)
    job.apply(changes((1, 4)), 2)
    assert state() == after and spark.read.parquet(f"{job.root}/quality").where(F.col("outcome") == "Failed").count() == 0
