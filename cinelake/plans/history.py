"""Jobs over the history of offers and changes: when offers were listed, and which titles have changed since their last fetch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.operators.history import listing_runs, numbered_checks
from cinelake.operators.offers import listed_offers
from cinelake.plans.lake import AS_OF_TIME, Lake
from cinelake.sources.landed import offer_index, with_offer_document

_GOOD = "status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END"

# DuckDB SQL over the landed tables: runs of consecutive good checks of a title that list an offer.
OFFER_HISTORY_SQL = f"""
WITH good AS (
    SELECT *, row_number() OVER w AS n, lead(checked_at) OVER w AS next_at FROM offer_checks WHERE {_GOOD}
    WINDOW w AS (PARTITION BY media_type, id ORDER BY checked_at, check_id)
), items AS (
    SELECT media_type, good.id, n, checked_at, next_at, kind AS provider_type, CAST(e.value->>'provider_id' AS INTEGER) AS provider_id, min(e.value->>'provider_name') AS provider_name
    FROM good, (VALUES ('flatrate'), ('rent'), ('buy')) k(kind), json_each(body, '$.results.BR.' || kind) e
    WHERE length(e.value->>'provider_name') > 0 GROUP BY ALL
), marked AS (
    SELECT *, n - row_number() OVER (PARTITION BY media_type, id, provider_type, provider_id ORDER BY n) AS island FROM items
)
SELECT media_type, id, provider_type, provider_id,
       CAST(row_number() OVER (PARTITION BY media_type, id, provider_type, provider_id ORDER BY min(n)) AS INTEGER) AS run,
       arg_max(provider_name, n) AS provider_name, min(checked_at) AS listed_from, max(checked_at) AS last_seen,
       max(struct_pack(n := n, t := next_at)).t AS listed_until, count(*) AS checks
FROM marked GROUP BY media_type, id, provider_type, provider_id, island
"""

# DuckDB SQL over the landed tables, as of the default instant 2026-07-01.
PENDING_REFRESHES_SQL = f"""
WITH catalog AS (
    SELECT DISTINCT media_type, CAST(r.value->>'id' AS BIGINT) AS id FROM title_pages, json_each(body, '$.results') r
    WHERE feed = 'discover' AND {_GOOD} AND json_type(body, '$.results') = 'ARRAY' AND r.value->>'id' IS NOT NULL
), fetched AS (
    SELECT media_type, id, max(fetched_at) AS last_fetched FROM title_docs WHERE {_GOOD} AND fetched_at < TIMESTAMP '2026-07-01' GROUP BY ALL
), changed AS (SELECT DISTINCT change_uid, media_type, id, changed_at FROM change_log WHERE seen_at < TIMESTAMP '2026-07-01')
SELECT media_type, id, last_fetched, min(changed_at) AS first_change, max(changed_at) AS last_change, count(*) AS changes
FROM changed JOIN catalog USING (media_type, id) LEFT JOIN fetched USING (media_type, id)
WHERE last_fetched IS NULL OR changed_at > last_fetched GROUP BY ALL
"""


def offer_history(spark: SparkSession, tables_dir: str, region: str = "BR") -> DataFrame:
    """The intervals during which each offer of each followed title was listed, from its repeated checks.

    A check that fails says nothing: it neither ends nor splits an interval. One that lists no offers in ``region`` ends
    all. ``listed_until`` is the time of the first check that no longer lists the offer, null while it is still listed.
    """
    title = ["media_type", "id"]
    good = offer_index(Lake(spark, tables_dir).table("offer_checks")).where("good")
    checks = numbered_checks(good, title, "checked_at", "check_id").checkpoint(eager=True)
    offers = listed_offers(with_offer_document(checks), region, [*title, "n", "checked_at"])
    listed = offers.groupBy(*title, "n", "checked_at", "provider_type", "provider_id").agg(F.min("provider_name").alias("provider_name"))
    runs = listing_runs(checks, listed, title, ["provider_type", "provider_id"], "checked_at", "provider_name")
    return runs.select(
        *title, "provider_type", "provider_id", "run", "provider_name", F.col("first").alias("listed_from"), F.col("last").alias("last_seen"), F.col("until").alias("listed_until"), "checks"
    )


def pending_refreshes(spark: SparkSession, tables_dir: str, as_of: str = AS_OF_TIME) -> DataFrame:
    """Catalog titles that changed upstream since their last good detail fetch, as known at ``as_of``.

    Replayed change entries count once. A title never fetched has all its changes open. Failed fetches settle nothing.
    """
    lake, end = Lake(spark, tables_dir), F.lit(as_of).cast("timestamp_ntz")
    title = ["media_type", "id"]
    fetched = lake.detail_log.where(F.col("good") & (F.col("fetched_at") < end)).groupBy(*title).agg(F.max("fetched_at").alias("last_fetched"))
    changes = lake.table("change_log").where((F.col("seen_at") < end) & F.col("id").isNotNull()).select("change_uid", *title, "changed_at").dropDuplicates(["change_uid"])
    known = changes.join(lake.discover_records.select(*title).distinct(), title, "left_semi").join(fetched, title, "left")
    open_ = known.where(F.col("last_fetched").isNull() | (F.col("changed_at") > F.col("last_fetched")))
    return open_.groupBy(*title).agg(
        F.max("last_fetched").alias("last_fetched"), F.min("changed_at").alias("first_change"), F.max("changed_at").alias("last_change"), F.count(F.lit(1)).alias("changes")
    )
