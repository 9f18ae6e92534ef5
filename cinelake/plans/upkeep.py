"""Jobs that keep the maintained detail and offer tables current: month by month, for one year, and for changed titles.

The tables lie in the shared folder and stay there between runs. Where a job would fetch titles anew from an upstream
service, it takes what the landed fetch log knew of them at that time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.operators import detail_store as S
from cinelake.operators import incremental
from cinelake.operators.details import month_start
from cinelake.operators.localize import localize_texts, prefix_detector, prefix_translator
from cinelake.operators.offers import good_offer_fetches
from cinelake.plans.lake import AS_OF, REFRESH_YEAR, Lake
from cinelake.session import lake_dir, new_folder
from cinelake.sources import sinks

BACKFILL_FROM_YEAR = "2020"

# DuckDB SQL over the landed tables: the state of every title after all months, with the stand-in translator.
MAINTAIN_DETAILS_SQL = r"""
WITH RECURSIVE good AS (
    SELECT media_type, id, fetch_id, fetched_at, date_trunc('month', fetched_at) AS month, body,
           CASE WHEN media_type = 'tv' THEN body->>'$.first_air_date' ELSE body->>'$.release_date' END AS released
    FROM title_docs WHERE status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
), batch AS (
    SELECT *, row_number() OVER (PARTITION BY media_type, id ORDER BY month) AS n, count(*) OVER (PARTITION BY media_type, id) AS months FROM (
        SELECT * FROM good WHERE length(released) > 0
        QUALIFY row_number() OVER (PARTITION BY media_type, id, month ORDER BY fetched_at DESC, fetch_id DESC) = 1
    )
), own AS (
    SELECT b.fetch_id, t.value AS e FROM batch b, json_each(b.body, '$.translations.translations') t
    WHERE t.value->>'iso_639_1' = 'pt' AND t.value->>'iso_3166_1' = 'BR'
    QUALIFY row_number() OVER (PARTITION BY b.fetch_id ORDER BY CAST(t.key AS INTEGER)) = 1
), words AS (
    SELECT fetch_id, string_agg(name, ', ' ORDER BY part, pos) AS names FROM (
        SELECT b.fetch_id, 0 AS part, CAST(k.key AS INTEGER) AS pos, k.value->>'name' AS name FROM batch b, json_each(b.body, '$.keywords.keywords') k
        UNION ALL
        SELECT b.fetch_id, 1, CAST(k.key AS INTEGER), k.value->>'name' FROM batch b, json_each(b.body, '$.keywords.results') k
        WHERE coalesce(json_array_length(b.body, '$.keywords.keywords'), 0) = 0
    ) WHERE length(name) > 0 GROUP BY fetch_id
), texts AS (
    SELECT b.media_type, b.id, b.n, field, nullif(source, '') AS source, nullif(regexp_replace(native, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '') AS native
    FROM batch b LEFT JOIN own USING (fetch_id) LEFT JOIN words USING (fetch_id), LATERAL (VALUES
        ('overview', b.body->>'$.overview', e->>'$.data.overview'), ('tagline', b.body->>'$.tagline', e->>'$.data.tagline'),
        ('keywords', names, CAST(NULL AS VARCHAR))) f(field, source, native)
), state AS (
    SELECT media_type, id, n, field, source,
           coalesce(native, CASE WHEN starts_with(source, '[PT] ') THEN source ELSE '[PT] ' || source END) AS target,
           CAST(native IS NULL AND source IS NOT NULL AND NOT starts_with(source, '[PT] ') AS INTEGER) AS sent
    FROM texts WHERE n = 1
    UNION ALL
    SELECT t.media_type, t.id, t.n, t.field, t.source,
           coalesce(t.native, CASE WHEN t.source = s.source THEN s.target WHEN starts_with(t.source, '[PT] ') THEN t.source ELSE '[PT] ' || t.source END),
           s.sent + CAST(t.native IS NULL AND t.source IS NOT NULL AND t.source IS DISTINCT FROM s.source AND NOT starts_with(t.source, '[PT] ') AS INTEGER)
    FROM state s JOIN texts t ON t.media_type = s.media_type AND t.id = s.id AND t.field = s.field AND t.n = s.n + 1
)
SELECT b.media_type, b.id, substring(b.released, 1, 4) AS year, b.fetch_id,
       max(s.target) FILTER (WHERE field = 'overview') AS overview_pt, max(s.target) FILTER (WHERE field = 'tagline') AS tagline_pt,
       max(s.target) FILTER (WHERE field = 'keywords') AS keywords_pt, CAST(b.months AS INTEGER) AS months, CAST(sum(s.sent) AS BIGINT) AS texts_sent
FROM batch b JOIN state s USING (media_type, id, n) WHERE b.n = b.months GROUP BY b.media_type, b.id, b.released, b.fetch_id, b.months
"""


def merge_months(spark: SparkSession, path: str, fetches: DataFrame, detect=None, translate=None) -> None:
    """Applies a fetch log to the detail table at ``path``, one calendar month after another."""
    by_month = fetches.withColumn("_month", F.trunc("fetched_at", "month"))
    folder = new_folder(spark, "fetches-by-month")
    # All documents are checked in one pass; each month then reads only its own.
    by_month.write.partitionBy("_month").parquet(folder)
    log = spark.read.schema(by_month.schema).parquet(folder)
    for row in log.select("_month").distinct().orderBy("_month").collect():
        S.merge_details(spark, path, log.where(F.col("_month") == row["_month"]).drop("_month"), detect or prefix_detector(), translate or prefix_translator())


def maintain_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One localized detail table, built from nothing by the fetches of each month in turn.

    A month translates only texts that are new or have changed, and rewrites only the release years of its titles.
    """
    path = lake_dir(spark, tables_dir, f"details_by_month_{uuid.uuid4().hex}")
    merge_months(spark, path, _dated(Lake(spark, tables_dir)))
    return S.read_details(spark, path).select("media_type", "id", "year", "fetch_id", "overview_pt", "tagline_pt", "keywords_pt", "months", "texts_sent")


def _dated(lake: Lake) -> DataFrame:
    return lake.detail_log.where(F.col("good") & (F.length("date_text") > 0))


def _instant(day: str | Column) -> Column:
    return (F.lit(day) if isinstance(day, str) else day).cast("date").cast("timestamp_ntz")


class MaintainedTables:
    """The lake's detail and offer tables between runs."""

    def __init__(self, lake: Lake, region: str = "BR"):
        self.lake, self.spark, self.region = lake, lake.spark, region
        self.details_path = lake_dir(lake.spark, lake.tables_dir, "maintained", "details")
        self.offers_path = lake_dir(lake.spark, lake.tables_dir, "maintained", "offers")

    @property
    def details(self) -> DataFrame:
        return S.read_details(self.spark, self.details_path)

    @property
    def offers(self) -> DataFrame:
        return S.read_offers(self.spark, self.offers_path)

    def catch_up(self, end: Column) -> None:
        """Applies what the fetch logs hold from the latest stored fetch up to the instant ``end``.

        The first run therefore loads the whole log, and later ones only what has come since.
        """
        for stored, log, merge in ((self.details, _dated(self.lake), self._merge_details), (self.offers, good_offer_fetches(self.lake.offer_docs), self._merge_offers)):
            last = stored.agg(F.max("fetched_at")).first()[0]
            fresh = log.where(F.col("fetched_at") < end)
            merge(fresh if last is None else fresh.where(F.col("fetched_at") > F.lit(last).cast("timestamp_ntz")))

    def _merge_details(self, fetches: DataFrame, **how) -> DataFrame:
        return S.merge_details(self.spark, self.details_path, fetches, prefix_detector(), prefix_translator(), **how)

    def _merge_offers(self, fetches: DataFrame, **how) -> None:
        S.merge_offers(self.spark, self.offers_path, fetches, self.details, self.region, **how)

    def refresh(self, titles: DataFrame, end: Column, offers_of: DataFrame | None = None, processed_on: str | None = None) -> DataFrame:
        """Fetches ``titles`` anew as of ``end`` and stores their details and offers (or the offers of ``offers_of``)."""
        found = self._merge_details(_dated(self.lake).where(F.col("fetched_at") < end).join(titles, S.TITLE, "left_semi"), processed_on=processed_on, again=True)
        log = good_offer_fetches(self.lake.offer_docs).where(F.col("fetched_at") < end)
        self._merge_offers(log.join(titles if offers_of is None else offers_of, S.TITLE, "left_semi"), processed_on=processed_on)
        return found


def enrich_year(spark: SparkSession, tables_dir: str, year: str = REFRESH_YEAR, as_of: str = AS_OF, force: bool = False, region: str = "BR") -> DataFrame:
    """Monthly enrichment of requested ``year`` on the day ``as_of``.

    Titles of the year whose details were not processed this month are fetched, localized and stored under their
    release year; those whose offers are older than the month get new offers. ``force`` takes all titles of the year.
    What was done stays stored, so a second run on the same day finds nothing to do.

    Returns every title of the year that has details, with its number of offers; ``refreshed`` marks what this run did.
    """
    lake = Lake(spark, tables_dir)
    tables, end = MaintainedTables(lake, region), _instant(F.date_add(F.lit(as_of).cast("date"), 1))
    tables.catch_up(end)
    titles = lake.discover_records.where(F.col("year") == year).select(*S.TITLE).distinct().checkpoint(eager=True)

    def still_due(stored: DataFrame, day: str) -> DataFrame:
        return titles if force else titles.join(stored.where(F.col(day) >= month_start(as_of)), S.TITLE, "left_anti").checkpoint(eager=True)

    due = still_due(tables.details, "processed_date")
    tables.refresh(due, end, still_due(tables.offers, "updated_date"), as_of)
    counts = tables.offers.groupBy(*S.TITLE).agg(F.count(F.lit(1)).alias("offers"))
    rows = tables.details.join(titles, S.TITLE, "left_semi").join(due.withColumn("refreshed", F.lit(True)), S.TITLE, "left").join(counts, S.TITLE, "left")
    return rows.select(
        *S.TITLE, "year", "fetch_id", "processed_date", "overview_pt", "tagline_pt", "keywords_pt",
        F.coalesce("offers", F.lit(0)).cast("bigint").alias("offers"), F.coalesce("refreshed", F.lit(False)).alias("refreshed"),
    )


def refresh_changed(lake: Lake, changed: DataFrame, as_of: str) -> tuple[DataFrame, DataFrame]:
    """Refreshes the details and offers of the week's changed catalog titles in the maintained tables.

    Returns the ``(media_type, year)`` partitions that this touched, repaired where they held a title twice, and the
    titles for which no details were found.
    """
    tables = MaintainedTables(lake)
    tables.catch_up(_instant(F.date_sub(F.lit(as_of).cast("date"), 7)))
    titles = changed.select(*S.TITLE).distinct().checkpoint(eager=True)
    found = tables.refresh(titles, _instant(as_of))
    touched = found.select(*S.PARTITION).distinct()
    order = [F.col("processed_date").desc(), F.col("fetch_id").desc()]
    incremental.repair_duplicates(lake.spark, tables.details_path, S.PARTITION, ["id"], order, tables.details.schema, partitions=touched)
    return touched, titles.join(found, S.TITLE, "left_anti")


def backfill_translations(spark: SparkSession, tables_dir: str, from_year: str = BACKFILL_FROM_YEAR, as_of: str = AS_OF, attempts: int = 3, translate=None) -> DataFrame:
    """Reruns translation on the stored texts of release years from ``from_year`` on, without fetching anything.

    Only texts that still lack a translation and were tried fewer than ``attempts`` times are sent again, and only the
    years of their titles are rewritten. Returns the stored rows of all chosen years.
    """
    tables = MaintainedTables(Lake(spark, tables_dir))
    tables.catch_up(_instant(F.date_add(F.lit(as_of).cast("date"), 1)))
    fields = ("overview", "tagline", "keywords")
    chosen = tables.details.where(F.col("year") >= from_year)
    open_ = [F.col(f"{f}_needs_translation") & (F.col(f"{f}_translation_attempts") < attempts) for f in fields]
    waiting = chosen.where(open_[0] | open_[1] | open_[2]).checkpoint(eager=True)
    if not waiting.isEmpty():
        done = localize_texts(waiting, prefix_detector(), translate or prefix_translator()).drop("texts_sent").join(waiting.select(*S.TITLE, "texts_sent"), S.TITLE)
        incremental.upsert(spark, tables.details_path, done.select(*chosen.columns).checkpoint(eager=True), S.TITLE, S.PARTITION, chosen.schema)
    return tables.details.where(F.col("year") >= from_year).select(
        *S.TITLE, "year", *(f"{f}_pt" for f in fields), *(f"{f}_{state}" for state in ("translation_attempts", "needs_translation") for f in fields)
    )
