"""Invariants of the serving table and the detail extractors, checked against plain Python."""

from __future__ import annotations

import json

from pyspark.sql import functions as F
from cinelake.plans import details, maintenance, serving
from cinelake.plans.lake import Lake


def _first(items, pred):
    return next((x for x in items if pred(x)), None)


def _expected(doc, media_type):
    credits = doc.get("credits") or {}
    cast = credits.get("cast") or []
    crew = credits.get("crew") or []
    order = sorted(range(len(cast)), key=lambda i: (cast[i].get("order") if cast[i].get("order") is not None else 999, i))
    actors = [cast[i].get("name") for i in order if cast[i].get("name")][:5]
    directors = [c["name"] for c in crew if c.get("job") == "Director" and c.get("name")]
    producers = []
    for c in crew:
        if c.get("job") in ("Producer", "Executive Producer") and c.get("name") and c["name"] not in producers:
            producers.append(c["name"])
    kw = (doc.get("keywords") or {}).get("keywords") or []
    if not kw:
        kw = (doc.get("keywords") or {}).get("results") or []
    videos = (doc.get("videos") or {}).get("results") or []
    trailers = [v for v in videos if v.get("type") == "Trailer" and v.get("site") == "YouTube" and v.get("key")]
    pick = _first(trailers, lambda v: v.get("official")) or _first(trailers, lambda v: not v.get("official"))
    recs = [e for e in ((doc.get("recommendations") or {}).get("results") or [])[:10] if e.get("id") is not None]
    seasons = doc.get("seasons") or []
    if media_type == "tv":
        entry = _first((doc.get("content_ratings") or {}).get("results") or [], lambda e: e.get("iso_3166_1") == "BR")
        cert = (entry or {}).get("rating") or None
    else:
        certs = [d.get("certification") for e in ((doc.get("release_dates") or {}).get("results") or []) if e.get("iso_3166_1") == "BR"
                 for d in (e.get("release_dates") or []) if d.get("certification")]
        cert = certs[0] if certs else None
    return {
        "actor_names": ", ".join(actors) or None,
        "director": ", ".join(directors) or None,
        "producer": ", ".join(producers[:3]) or None,
        "keywords": ", ".join(k["name"] for k in kw if k.get("name")) or None,
        "trailer_url": f"https://www.youtube.com/watch?v={pick['key']}" if pick else None,
        "recommended_ids": ", ".join(str(e["id"]) for e in recs) or None,
        "season_episode_counts": ", ".join("" if s.get("episode_count") is None else str(s["episode_count"]) for s in seasons) or None,
        "certification": cert,
    }


def test_parse_details_matches_python(spark, sf001):
    rows = details.parse_details(spark, sf001).collect()
    bodies = {r.fetch_id: (r.media_type, r.body) for r in spark.read.parquet(f"{sf001}/title_docs.parquet").collect()}
    assert rows
    for r in rows:
        media_type, body = bodies[r.fetch_id]
        want = _expected(json.loads(body), media_type)
        for k, v in want.items():
            assert r[k] == v, (r.fetch_id, k, r[k], v)


def test_upsert_and_replace_reruns_change_nothing(spark, sf001):
    from cinelake.operators import incremental as M
    from cinelake.session import lake_dir

    first = {tuple(r) for r in maintenance.upsert_details(spark, sf001).collect()}
    path = lake_dir(spark, sf001, "details")
    lake = Lake(spark, sf001)
    dated = lake.detail_log.where(F.col("good") & (F.length("date_text") > 0)).withColumn("year", F.substring("date_text", 1, 4))
    batch = maintenance._latest_rows(dated.where(F.col("fetched_at") >= F.lit(maintenance.CUTOFF).cast("timestamp_ntz")))
    M.upsert(spark, path, batch, ["media_type", "id"], ["media_type", "year"], maintenance.DETAIL_ROW_SCHEMA)
    again = {tuple(r) for r in spark.read.schema(maintenance.DETAIL_ROW_SCHEMA).parquet(path).select("media_type", "year", "id", "fetch_id").collect()}
    assert first == again

    offers = {tuple(r) for r in maintenance.replace_offers(spark, sf001).collect()}
    opath = lake_dir(spark, sf001, "watch_providers")
    good = maintenance.good_offer_fetches(lake.offer_docs)
    later = maintenance.latest_fetch(good.where(F.col("fetched_at") >= F.lit(maintenance.CUTOFF).cast("timestamp_ntz")))
    M.replace_groups(
        spark, opath, maintenance._offer_rows(later, "BR"), later.select("media_type", "id").distinct(),
        ["media_type", "id"], ["media_type", "month"], maintenance.OFFER_ROW_SCHEMA,
    )
    stored = spark.read.schema(maintenance.OFFER_ROW_SCHEMA).parquet(opath)
    again = {tuple(r) for r in stored.select("media_type", "id", "provider_type", "provider_id", "provider_name", "updated_date").collect()}
    assert offers == again
