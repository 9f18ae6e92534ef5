"""Detail-document jobs: latest and past states, freshness, native text, credits, related titles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.functions import nested as N
from cinelake.operators import details as D
from cinelake.operators.lookups import label_codes, lookup_label
from cinelake.plans.catalog import TITLES_SQL, _OFFERS_SQL
from cinelake.plans.lake import AS_OF, AS_OF_TIME, REFRESH_YEAR, Lake

# DuckDB SQL over the landed tables (views under their names) stating what the detail jobs return
# for their default parameters: reporting day 2026-07-15, point in time 2026-07-01, year 2024.
GOOD_DETAILS_SQL = """
good_details AS (
    SELECT fetch_id, media_type, id, fetched_at, CAST(fetched_at AS DATE) AS processed_date, body,
           CASE WHEN media_type = 'tv' THEN body->>'$.first_air_date' ELSE body->>'$.release_date' END AS date_text
    FROM title_docs WHERE status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
), latest AS (
    SELECT *, substring(date_text, 1, 4) AS year FROM good_details WHERE length(date_text) > 0
    QUALIFY row_number() OVER (PARTITION BY media_type, id ORDER BY processed_date DESC, fetched_at DESC, fetch_id DESC) = 1
)"""

LATEST_DETAILS_SQL = "WITH " + GOOD_DETAILS_SQL + """
SELECT media_type, id, year, processed_date, fetch_id, body->>'$.status' AS status FROM latest
"""

DETAILS_AS_OF_SQL = """
WITH b AS (
    SELECT *, coalesce(status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END, false) AS good
    FROM title_docs WHERE fetched_at < TIMESTAMP '2026-07-01 00:00:00'
), n AS (SELECT media_type, id, count(*) AS fetches FROM b GROUP BY media_type, id),
best AS (
    SELECT media_type, id, fetch_id, fetched_at FROM b WHERE good
    QUALIFY row_number() OVER (PARTITION BY media_type, id ORDER BY fetched_at DESC, fetch_id DESC) = 1
)
SELECT best.media_type, best.id, best.fetch_id, best.fetched_at, n.fetches FROM best JOIN n USING (media_type, id)
"""

PROCESSED_THIS_MONTH_SQL = "WITH " + GOOD_DETAILS_SQL + """
SELECT media_type, id, max(processed_date) AS last_processed FROM good_details
WHERE processed_date BETWEEN DATE '2026-07-01' AND DATE '2026-07-15' GROUP BY media_type, id
"""

_STRIP = "regexp_replace({x}, '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g')"

NATIVE_OVERVIEWS_SQL = "WITH " + GOOD_DETAILS_SQL + """, entry AS (
    SELECT l.media_type, l.id, t.value AS e FROM latest l, json_each(l.body, '$.translations.translations') t
    WHERE t.value->>'iso_639_1' = 'pt' AND t.value->>'iso_3166_1' = 'BR'
    QUALIFY row_number() OVER (PARTITION BY l.media_type, l.id ORDER BY CAST(t.key AS INTEGER)) = 1
)
SELECT l.media_type, l.id,
       nullif(""" + _STRIP.format(x="e->>'$.data.overview'") + """, '') AS overview_pt,
       nullif(""" + _STRIP.format(x="e->>'$.data.tagline'") + """, '') AS tagline_pt
FROM latest l LEFT JOIN entry USING (media_type, id)
"""

UPCOMING_RELEASES_SQL = "WITH " + GOOD_DETAILS_SQL + """, d AS (
    SELECT media_type, id,
           CASE WHEN media_type = 'tv' THEN body->>'$.next_episode_to_air.air_date' ELSE body->>'$.release_date' END AS t
    FROM latest
), parsed AS (
    SELECT media_type, id, CASE WHEN regexp_full_match(t, '\\d{4}-\\d{2}-\\d{2}') THEN TRY_CAST(t AS DATE) END AS upcoming_date FROM d
)
SELECT media_type, id, upcoming_date, CAST(upcoming_date - DATE '2026-07-15' AS INTEGER) AS days_ahead
FROM parsed WHERE upcoming_date > DATE '2026-07-15'
"""

PERSON_FILMOGRAPHY_SQL = "WITH " + GOOD_DETAILS_SQL + """, credits AS (
    SELECT l.media_type, l.id, c.value->>'name' AS person, 'Cast' AS role, CAST(c.value->>'order' AS INTEGER) AS billing
    FROM latest l, json_each(l.body, '$.credits.cast') c
    UNION ALL
    SELECT l.media_type, l.id, c.value->>'name', c.value->>'job', CAST(NULL AS INTEGER)
    FROM latest l, json_each(l.body, '$.credits.crew') c
)
SELECT person, media_type, id, role, min(billing) AS billing FROM credits
WHERE length(person) > 0 AND length(role) > 0 GROUP BY person, media_type, id, role
"""

COLLABORATOR_PAIRS_SQL = "WITH " + GOOD_DETAILS_SQL + """, crew AS (
    SELECT DISTINCT l.media_type, l.id, c.value->>'name' AS director
    FROM latest l, json_each(l.body, '$.credits.crew') c WHERE c.value->>'job' = 'Director' AND length(c.value->>'name') > 0
), cast_ AS (
    SELECT DISTINCT l.media_type, l.id, c.value->>'name' AS actor
    FROM latest l, json_each(l.body, '$.credits.cast') c WHERE length(c.value->>'name') > 0
)
SELECT director, actor, count(*) AS titles FROM crew JOIN cast_ USING (media_type, id)
WHERE director <> actor GROUP BY director, actor HAVING count(*) >= 2
"""

RELATED_TITLES_SQL = "WITH " + GOOD_DETAILS_SQL + ", " + TITLES_SQL + """, items AS (
    SELECT l.media_type, l.id, 'recommended' AS kind, CAST(x.key AS INTEGER) AS k, CAST(x.value->>'id' AS BIGINT) AS rid,
           CASE WHEN l.media_type = 'tv' THEN x.value->>'name' ELSE x.value->>'title' END AS t
    FROM latest l, json_each(l.body, '$.recommendations.results') x WHERE CAST(x.key AS INTEGER) < 10
    UNION ALL
    SELECT l.media_type, l.id, 'similar', CAST(x.key AS INTEGER), CAST(x.value->>'id' AS BIGINT),
           CASE WHEN l.media_type = 'tv' THEN x.value->>'name' ELSE x.value->>'title' END
    FROM latest l, json_each(l.body, '$.similar.results') x WHERE CAST(x.key AS INTEGER) < 10
), kept AS (
    SELECT *, row_number() OVER (PARTITION BY media_type, id, kind ORDER BY k) AS position FROM items WHERE rid IS NOT NULL
)
SELECT k.media_type, k.id, k.kind, CAST(k.position AS INTEGER) AS position, k.rid AS related_id,
       coalesce(CASE WHEN length(trim(tt.title)) > 0 THEN tt.title END, CASE WHEN length(trim(k.t)) > 0 THEN k.t END) AS related_title
FROM kept k LEFT JOIN titles tt ON tt.media_type = k.media_type AND tt.id = k.rid
"""

CODE_LABELS_SQL = "WITH " + GOOD_DETAILS_SQL + ", " + TITLES_SQL + """, newest AS (
    SELECT * FROM good_details
    QUALIFY row_number() OVER (PARTITION BY media_type, id ORDER BY processed_date DESC, fetched_at DESC, fetch_id DESC) = 1
), codes AS (
    SELECT t.media_type, t.id, t.rec->>'original_language' AS lang,
           CASE WHEN coalesce(json_array_length(l.body, '$.origin_country'), 0) > 0 THEN l.body->'$.origin_country'
                WHEN t.media_type = 'tv' THEN t.rec->'$.origin_country' END AS countries
    FROM titles t LEFT JOIN newest l USING (media_type, id)
), each_code AS (
    SELECT c.media_type, c.id, CAST(x.key AS INTEGER) AS pos, x.value->>'$' AS code FROM codes c, json_each(c.countries) x
), labels AS (
    SELECT e.media_type, e.id, string_agg(coalesce(k.english_name, e.code), ', ' ORDER BY e.pos) AS names
    FROM each_code e LEFT JOIN country_list k ON k.iso_3166_1 = e.code GROUP BY e.media_type, e.id
), firsts AS (
    SELECT e.media_type, e.id, k.english_name FROM each_code e LEFT JOIN country_list k ON k.iso_3166_1 = e.code WHERE e.pos = 0
)
SELECT c.media_type, c.id, coalesce(CASE WHEN lg.iso_639_1 = 'pt' AND trim(lg.name) <> '' THEN lg.name END, lg.english_name, lg.name) AS language_name, f.english_name AS origin_country_name,
       CASE WHEN coalesce(json_array_length(c.countries), 0) > 0 THEN lb.names END AS origin_country_names
FROM codes c LEFT JOIN language_list lg ON lg.iso_639_1 = c.lang
LEFT JOIN firsts f USING (media_type, id) LEFT JOIN labels lb USING (media_type, id)
"""

_DISCOVER_IDS_SQL = """
discover_ids AS (
    SELECT DISTINCT p.media_type, p.req_year AS year, CAST(r.value->>'id' AS BIGINT) AS id
    FROM title_pages p, json_each(p.body, '$.results') r
    WHERE p.feed = 'discover' AND p.status = 200 AND CASE WHEN json_valid(p.body) THEN json_type(p.body) = 'OBJECT' ELSE false END
      AND json_type(p.body, '$.results') = 'ARRAY' AND r.value->>'id' IS NOT NULL
)"""

REFRESH_DELTA_SQL = "WITH " + GOOD_DETAILS_SQL + ", " + _DISCOVER_IDS_SQL + """, done AS (
    SELECT DISTINCT media_type, id FROM good_details WHERE processed_date BETWEEN DATE '2026-07-01' AND DATE '2026-07-15'
)
SELECT DISTINCT media_type, id FROM discover_ids d WHERE year = '2024' AND NOT EXISTS (
    SELECT 1 FROM done WHERE done.media_type = d.media_type AND done.id = d.id)
"""

_OFFERS_AS_OF_SQL = _OFFERS_SQL.replace(
    "WHERE status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END",
    "WHERE status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AND CAST(fetched_at AS DATE) <= DATE '2026-07-15'",
)

STALE_OFFER_KEYS_SQL = "WITH " + _DISCOVER_IDS_SQL + ", " + _OFFERS_AS_OF_SQL + """, current AS (
    SELECT media_type, id FROM offers GROUP BY media_type, id HAVING min(updated_date) >= DATE '2026-07-01'
)
SELECT DISTINCT media_type, id FROM discover_ids d WHERE year = '2024'
  AND NOT EXISTS (SELECT 1 FROM current c WHERE c.media_type = d.media_type AND c.id = d.id)
"""

CATALOG_FRESHNESS_SQL = "WITH " + GOOD_DETAILS_SQL + ", " + _DISCOVER_IDS_SQL + ", " + _OFFERS_AS_OF_SQL + """, fresh AS (
    SELECT DISTINCT media_type, id FROM good_details WHERE processed_date BETWEEN DATE '2026-07-01' AND DATE '2026-07-15'
), current AS (
    SELECT media_type, id FROM offers GROUP BY media_type, id HAVING min(updated_date) >= DATE '2026-07-01'
)
SELECT d.media_type, d.year, count(*) AS titles, count(f.id) AS fresh_details, count(*) - count(c.id) AS stale_offers
FROM discover_ids d LEFT JOIN fresh f USING (media_type, id) LEFT JOIN current c USING (media_type, id)
GROUP BY d.media_type, d.year
"""

TRANSLATION_COVERAGE_SQL = "WITH " + GOOD_DETAILS_SQL + """, entry AS (
    SELECT l.media_type, l.id, t.value AS e FROM latest l, json_each(l.body, '$.translations.translations') t
    WHERE t.value->>'iso_639_1' = 'pt' AND t.value->>'iso_3166_1' = 'BR'
    QUALIFY row_number() OVER (PARTITION BY l.media_type, l.id ORDER BY CAST(t.key AS INTEGER)) = 1
), flags AS (
    SELECT l.media_type, l.year,
           coalesce(length(""" + _STRIP.format(x="e->>'$.data.overview'") + """) > 0, false) AS native,
           coalesce(length(""" + _STRIP.format(x="l.body->>'$.overview'") + """) = 0, true) AS blank
    FROM latest l LEFT JOIN entry USING (media_type, id)
)
SELECT media_type, year, count(*) AS titles, count(*) FILTER (WHERE native) AS with_native,
       count(*) FILTER (WHERE blank) AS blank_overview,
       CAST(count(*) FILTER (WHERE native) AS DOUBLE) / count(*) AS share
FROM flags GROUP BY media_type, year
"""


def latest_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One detail row per title across all release-year partitions: the most recently processed."""
    latest = Lake(spark, tables_dir).latest_details
    return latest.select("media_type", "id", "year", "processed_date", "fetch_id", F.col("doc.status").alias("status"))


def parse_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every good detail fetch flattened into a typed detail row."""
    return D.parse_details(Lake(spark, tables_dir).details)


def details_as_of(spark: SparkSession, tables_dir: str, as_of: str = AS_OF_TIME) -> DataFrame:
    """The detail table as it stood at ``as_of``: each title's latest good fetch before it."""
    return D.details_as_of(Lake(spark, tables_dir).detail_log, as_of)


def processed_this_month(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Titles whose details were processed this calendar month (up to ``as_of``), in any partition."""
    return D.processed_since_month_start(Lake(spark, tables_dir).detail_log.where("good"), as_of)


def refresh_delta(
    spark: SparkSession, tables_dir: str, year: str = REFRESH_YEAR, as_of: str = AS_OF, force: bool = False
) -> DataFrame:
    """Ids of requested ``year`` still to fetch this month; ``force`` takes them all."""
    lake = Lake(spark, tables_dir)
    ids = lake.discover_records.where(F.col("year") == year).select("media_type", "id").distinct()
    if force:
        return ids
    done = D.processed_since_month_start(lake.detail_log.where("good"), as_of).select("media_type", "id")
    return ids.join(done, ["media_type", "id"], "left_anti")


def catalog_freshness(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Per media type and requested year: titles, titles processed this month, titles with stale offers.

    Offers are stale when a title has no good offer fetch up to ``as_of``, its latest one is dated
    before the month start, or that fetch lists no offer for the region.
    """
    lake = Lake(spark, tables_dir)
    titles = lake.discover_records.select("media_type", "year", "id").distinct()
    fresh = D.processed_since_month_start(lake.detail_log.where("good"), as_of).select("media_type", "id", F.lit(True).alias("fresh"))
    offers = lake.offers(until_date=as_of)
    current = offers.where(F.col("updated_date") >= D.month_start(as_of)).select("media_type", "id").distinct()
    current = current.withColumn("offers_ok", F.lit(True))
    joined = titles.join(fresh, ["media_type", "id"], "left").join(current, ["media_type", "id"], "left")
    return joined.groupBy("media_type", "year").agg(
        F.count(F.lit(1)).alias("titles"),
        F.count_if(F.coalesce("fresh", F.lit(False))).alias("fresh_details"),
        F.count_if(~F.coalesce("offers_ok", F.lit(False))).alias("stale_offers"),
    )


def stale_offer_keys(spark: SparkSession, tables_dir: str, year: str = REFRESH_YEAR, as_of: str = AS_OF) -> DataFrame:
    """Ids of requested ``year`` whose offers must be refreshed this month."""
    lake = Lake(spark, tables_dir)
    ids = lake.discover_records.where(F.col("year") == year).select("media_type", "id").distinct()
    offers = lake.offers(until_date=as_of)
    old = offers.groupBy("media_type", "id").agg(F.min("updated_date").alias("oldest"))
    current = old.where(F.col("oldest") >= D.month_start(as_of)).select("media_type", "id")
    return ids.join(current, ["media_type", "id"], "left_anti")


def native_overviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each title's own Portuguese (Brazil) overview and tagline, stripped, blank as NULL."""
    latest = Lake(spark, tables_dir).latest_details
    entry = N.native_sql("doc.translations.translations")
    return latest.select(
        "media_type",
        "id",
        N.stripped_or_null(f"{entry}.data.overview").alias("overview_pt"),
        N.stripped_or_null(f"{entry}.data.tagline").alias("tagline_pt"),
    )


def translation_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per media type and release year: share of titles whose overview already has Portuguese text."""
    latest = Lake(spark, tables_dir).latest_details
    entry = N.native_sql("doc.translations.translations")
    native = F.expr(f"coalesce(length({N.strip_sql(entry + '.data.overview')}) > 0, false)")
    blank = F.expr(f"coalesce(length({N.strip_sql('doc.overview')}) = 0, true)")
    agg = latest.groupBy("media_type", "year").agg(
        F.count(F.lit(1)).alias("titles"), F.count_if(native).alias("with_native"), F.count_if(blank).alias("blank_overview")
    )
    return agg.withColumn("share", (F.col("with_native") / F.col("titles")).cast("double"))


def upcoming_releases(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Titles released (or with a next episode) strictly after ``as_of``."""
    return D.upcoming(Lake(spark, tables_dir).latest_details, as_of)


def person_filmography(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every cast or crew name, the titles and roles they are credited with."""
    return D.filmography(Lake(spark, tables_dir).latest_details).select("person", "media_type", "id", "role", "billing")


def collaborator_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Director and actor pairs sharing at least two titles."""
    return D.collaborator_pairs(Lake(spark, tables_dir).latest_details)


def related_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each title's first ten recommended and similar titles with display names."""
    lake = Lake(spark, tables_dir)
    return D.related_titles(lake.latest_details, lake.titles)


def code_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display names of each title's original language and origin countries."""
    lake = Lake(spark, tables_dir)
    detail_countries = lake.newest_details.select(
        "media_type", "id", F.col("doc.origin_country").alias("detail_countries")
    )
    t = lake.titles.select("media_type", "id", "original_language", "origin_country").join(
        detail_countries, ["media_type", "id"], "left"
    )
    t = t.withColumn(
        "countries",
        F.when(F.size(F.coalesce("detail_countries", F.array())) > 0, F.col("detail_countries")).otherwise(F.col("origin_country")),
    )
    t = lookup_label(t, F.col("original_language"), lake.languages, "iso_639_1", F.coalesce("name_pt", "english_name", "name"), "language_name")
    countries = lake.countries
    t = t.withColumn("first_country", F.get(F.col("countries"), 0))
    t = lookup_label(t, F.col("first_country"), countries, "iso_3166_1", F.col("english_name"), "origin_country_name")
    t = label_codes(t, "countries", countries, "iso_3166_1", F.col("english_name"), "origin_country_names")
    return t.select("media_type", "id", "language_name", "origin_country_name", "origin_country_names")
