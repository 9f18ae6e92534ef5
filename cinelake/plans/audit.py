"""Quality, change-log and audit jobs: rule evaluation, weekly change lists, fetch reports, drift."""

from __future__ import annotations

from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.functions.names import canonical_name
from cinelake.operators import quality as Q
from cinelake.operators.localize import localize_names, prefix_detector, prefix_translator
from cinelake.operators.offers import good_offer_fetches
from cinelake.plans.catalog import INGEST_NOW_PLAYING_SQL, PROVIDERS_SQL, TITLES_SQL, _OFFERS_SQL, _canonical_sql
from cinelake.plans.lake import AS_OF, Lake
from cinelake.plans.upkeep import refresh_changed
from cinelake.schemas import OFFER_TYPES
from cinelake.session import lake_dir
from cinelake.sources import sinks
from cinelake.sources.landed import discover_records, is_json_object, with_offer_document

NO_YEAR = "sem_ano"
TIME_ZONE = "America/Sao_Paulo"

OFFER_T0 = "2026-04-01 00:00:00"
OFFER_T1 = "2026-10-01 00:00:00"

# DuckDB SQL over the landed tables that states what the weekly change list returns for the default
# reporting day 2026-07-15 (window 2026-07-08 .. 2026-07-14).
WEEKLY_CHANGE_LIST_SQL = """
SELECT media_type, '2026-07-08' AS start_date, '2026-07-14' AS end_date, list_sort(list(DISTINCT id)) AS ids
FROM change_log
WHERE CAST(changed_at AS DATE) BETWEEN DATE '2026-07-08' AND DATE '2026-07-14' AND id IS NOT NULL
GROUP BY media_type
"""

_GOOD_OFFERS = "status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END"


def _offers_before_sql(name: str, ts: str) -> str:
    return f"""{name} AS (
    WITH latest_o AS (
        SELECT fetch_id, media_type, id, fetched_at, body FROM offer_docs
        WHERE {_GOOD_OFFERS} AND fetched_at < TIMESTAMP '{ts}'
        QUALIFY row_number() OVER (PARTITION BY media_type, id ORDER BY fetched_at DESC, fetch_id DESC) = 1
    ), items AS (
        SELECT l.media_type, l.id, 'flatrate' AS provider_type, CAST(e.key AS INTEGER) AS pos, e.value AS item
        FROM latest_o l, json_each(l.body, '$.results.BR.flatrate') e
        UNION ALL SELECT l.media_type, l.id, 'rent', CAST(e.key AS INTEGER), e.value FROM latest_o l, json_each(l.body, '$.results.BR.rent') e
        UNION ALL SELECT l.media_type, l.id, 'buy', CAST(e.key AS INTEGER), e.value FROM latest_o l, json_each(l.body, '$.results.BR.buy') e
    )
    SELECT media_type, id, provider_type, CAST(item->>'provider_id' AS INTEGER) AS provider_id, item->>'provider_name' AS provider_name
    FROM items WHERE length(item->>'provider_name') > 0
    QUALIFY row_number() OVER (PARTITION BY media_type, id, provider_type, CAST(item->>'provider_id' AS INTEGER) ORDER BY pos) = 1
)"""


OFFER_CHANGES_SQL = "WITH " + _offers_before_sql("s0", "2026-04-01 00:00:00") + ", " + _offers_before_sql("s1", "2026-10-01 00:00:00") + """
SELECT s1.media_type, s1.id, s1.provider_type, s1.provider_id, s1.provider_name, 'added' AS change FROM s1
WHERE NOT EXISTS (SELECT 1 FROM s0 WHERE s0.media_type = s1.media_type AND s0.id = s1.id AND s0.provider_type = s1.provider_type AND s0.provider_id = s1.provider_id)
UNION ALL
SELECT s0.media_type, s0.id, s0.provider_type, s0.provider_id, s0.provider_name, 'removed' FROM s0
WHERE NOT EXISTS (SELECT 1 FROM s1 WHERE s1.media_type = s0.media_type AND s1.id = s0.id AND s1.provider_type = s0.provider_type AND s1.provider_id = s0.provider_id)
"""

PROVIDER_NAME_DRIFT_SQL = """
WITH good AS (SELECT fetch_id, fetched_at, body FROM offer_docs WHERE """ + _GOOD_OFFERS + """),
regions AS (SELECT fetch_id, fetched_at, r.value AS region FROM good, json_each(good.body, '$.results') r),
items AS (
    SELECT fetch_id, fetched_at, e.value AS item FROM regions, json_each(regions.region, '$.flatrate') e
    UNION ALL SELECT fetch_id, fetched_at, e.value FROM regions, json_each(regions.region, '$.rent') e
    UNION ALL SELECT fetch_id, fetched_at, e.value FROM regions, json_each(regions.region, '$.buy') e
), named AS (
    SELECT fetch_id, fetched_at, CAST(item->>'provider_id' AS INTEGER) AS provider_id, item->>'provider_name' AS provider_name
    FROM items WHERE item->>'provider_id' IS NOT NULL AND length(item->>'provider_name') > 0
), latest AS (
    SELECT provider_id, provider_name FROM named
    QUALIFY row_number() OVER (PARTITION BY provider_id ORDER BY fetched_at DESC, fetch_id DESC, provider_name DESC) = 1
)
SELECT n.provider_id, list_sort(list(DISTINCT n.provider_name)) AS names, any_value(l.provider_name) AS latest_name
FROM named n JOIN latest l USING (provider_id) GROUP BY n.provider_id HAVING count(DISTINCT n.provider_name) >= 2
"""

FETCH_FAILURE_REPORT_SQL = """
WITH rows_ AS (
    SELECT 'title_docs' AS source, media_type, CAST(fetched_at AS DATE) AS day, status, body FROM title_docs
    UNION ALL SELECT 'offer_docs', media_type, CAST(fetched_at AS DATE), status, body FROM offer_docs
    UNION ALL SELECT 'title_pages', media_type, CAST(landed_at AS DATE), status, body FROM title_pages
), flagged AS (
    SELECT source, media_type, day, coalesce(status <> 200, true) AS failed,
           coalesce(status = 200, false) AND NOT coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false) AS malformed
    FROM rows_
)
SELECT source, media_type, day, count(*) AS total,
       count(*) - count(*) FILTER (WHERE failed) - count(*) FILTER (WHERE malformed) AS good,
       count(*) FILTER (WHERE failed) AS failed, count(*) FILTER (WHERE malformed) AS malformed
FROM flagged GROUP BY source, media_type, day
"""

NOW_SHOWING_OFFERS_SQL = "WITH " + _OFFERS_SQL + """, p AS (
    SELECT page_uid, page, landed_at, body FROM title_pages
    WHERE feed = 'now_playing' AND status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
      AND json_type(body, '$.results') = 'ARRAY' AND json_type(body, '$.dates') = 'OBJECT'
), snap AS (SELECT * FROM p WHERE CAST(landed_at AS DATE) = (SELECT max(CAST(landed_at AS DATE)) FROM p)),
r AS (
    SELECT CAST(x.value->>'id' AS BIGINT) AS id, body->>'$.dates.minimum' AS s, body->>'$.dates.maximum' AS e
    FROM snap, json_each(snap.body, '$.results') x WHERE x.value->>'id' IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY CAST(x.value->>'id' AS BIGINT) ORDER BY page, page_uid, CAST(x.key AS INTEGER)) = 1
)
SELECT r.id, r.s AS theater_start_date, r.e AS theater_end_date,
       count(o.id) FILTER (WHERE o.provider_type = 'flatrate') AS streaming_offers,
       count(o.id) FILTER (WHERE o.provider_type IN ('rent', 'buy')) AS rent_buy_offers
FROM r LEFT JOIN offers o ON o.media_type = 'movie' AND o.id = r.id
GROUP BY r.id, r.s, r.e
"""

PROVIDER_CATALOG_SHARE_SQL = "WITH " + PROVIDERS_SQL + ", " + _OFFERS_SQL + ", " + TITLES_SQL + """, j AS (
    SELECT DISTINCT o.media_type, o.id, CASE WHEN o.provider_type = 'flatrate' THEN 'streaming' ELSE 'rent_buy' END AS grp, p.canonical_name
    FROM offers o JOIN providers p ON p.media_type = o.media_type AND p.provider_name = o.provider_name
), catalog AS (SELECT media_type, count(*) AS n FROM titles GROUP BY media_type)
SELECT j.media_type, j.canonical_name,
       count(DISTINCT j.id) FILTER (WHERE grp = 'streaming') AS streaming_titles,
       count(DISTINCT j.id) FILTER (WHERE grp = 'rent_buy') AS rent_buy_titles,
       CAST(count(DISTINCT j.id) AS DOUBLE) / any_value(c.n) AS share
FROM j LEFT JOIN catalog c USING (media_type) GROUP BY j.media_type, j.canonical_name
"""

GENRE_YEAR_POPULARITY_SQL = "WITH " + TITLES_SQL + """, ex AS (
    SELECT DISTINCT t.media_type, t.id, CAST(x.value AS INTEGER) AS genre_id,
           CASE WHEN length(t.rec->>'$.release_date') > 0 OR length(t.rec->>'$.first_air_date') > 0
                THEN substring(CASE WHEN t.media_type = 'tv' THEN t.rec->>'$.first_air_date' ELSE t.rec->>'$.release_date' END, 1, 4) END AS release_year,
           t.vote_average, t.popularity
    FROM titles t, json_each(t.rec, '$.genre_ids') x
), names AS (SELECT media_type, id AS genre_id, min(name) AS genre_name FROM genre_list WHERE id IS NOT NULL GROUP BY media_type, id)
SELECT ex.media_type, ex.genre_id, any_value(n.genre_name) AS genre_name, ex.release_year, count(*) AS titles,
       avg(ex.vote_average) AS avg_vote, sum(ex.popularity) AS popularity_sum
FROM ex LEFT JOIN names n USING (media_type, genre_id) GROUP BY ex.media_type, ex.genre_id, ex.release_year
"""

_DISCOVER_RECS_SQL = """
pages AS (
    SELECT page_uid, media_type, req_year, landed_at, body FROM title_pages
    WHERE feed = 'discover' AND status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
      AND json_type(body, '$.results') = 'ARRAY'
), recs AS (
    SELECT p.media_type, p.req_year AS year, p.page_uid, CAST(r.key AS INTEGER) AS pos, r.value AS rec
    FROM pages p, json_each(p.body, '$.results') r
)"""

_QUALITY_ROWS_SQL = _DISCOVER_RECS_SQL + """, t AS (
    SELECT 'discover_' || media_type AS source_table, year, CAST(rec->>'id' AS BIGINT) AS id,
           CASE WHEN media_type = 'tv' THEN rec->>'name' ELSE rec->>'title' END AS title,
           CAST(rec->>'vote_average' AS DOUBLE) AS va, CAST(rec->>'popularity' AS DOUBLE) AS pop
    FROM recs
), dup AS (
    SELECT source_table, year, coalesce(sum(n) FILTER (WHERE n > 1), 0) AS bad
    FROM (SELECT source_table, year, id, count(*) AS n FROM t GROUP BY source_table, year, id) GROUP BY source_table, year
), agg AS (
    SELECT source_table, year, count(*) FILTER (WHERE id IS NULL) AS c_id, count(*) FILTER (WHERE title IS NULL) AS c_title,
           count(*) FILTER (WHERE va < 0) AS v_lo, count(*) FILTER (WHERE va > 10) AS v_hi, count(*) FILTER (WHERE pop < 0) AS p_lo
    FROM t GROUP BY source_table, year
), results AS (
    SELECT source_table, year, 'IsComplete id' AS rule, 'Completude' AS category, c_id AS failing_rows FROM agg
    UNION ALL SELECT source_table, year, CASE WHEN source_table = 'discover_tv' THEN 'IsComplete name' ELSE 'IsComplete title' END, 'Completude', c_title FROM agg
    UNION ALL SELECT source_table, year, 'IsUnique id', 'Unicidade', bad FROM dup
    UNION ALL SELECT source_table, year, 'vote_average >= 0', 'Validade', v_lo FROM agg
    UNION ALL SELECT source_table, year, 'vote_average <= 10', 'Validade', v_hi FROM agg
    UNION ALL SELECT source_table, year, 'popularity >= 0', 'Validade', p_lo FROM agg
    UNION ALL SELECT source_table, year, 'RowCount > 0', 'Validade', 0 FROM agg
), quality AS (
    SELECT source_table, coalesce(year, 'sem_ano') AS year, rule, category,
           CASE WHEN failing_rows = 0 THEN 'Passed' ELSE 'Failed' END AS outcome, CAST(failing_rows AS BIGINT) AS failing_rows
    FROM results
)"""

EVALUATE_QUALITY_SQL = "WITH " + _QUALITY_ROWS_SQL + """
SELECT source_table, year, rule, category, outcome, failing_rows FROM quality
"""

QUALITY_DIGEST_SQL = "WITH " + _QUALITY_ROWS_SQL + """
SELECT source_table, year, count(*) AS failures, list('[' || category || '] ' || rule ORDER BY rule) AS lines
FROM quality WHERE outcome = 'Failed' GROUP BY source_table, year
"""



def _judged_sql(table: str, rows: str, complete: str, key: str, below: dict[str, tuple[str, str]] | None = None) -> str:
    """SQL results of one table: complete columns, one key, and conditions (rule name, broken where)."""
    first = f"IsUnique {key}" if " " not in key else f"Uniqueness {key} = 1"
    keys = key.replace(" ", ", ")
    rules = [(f"IsComplete {c}", "Completude", f"count(*) FILTER (WHERE {c} IS NULL)") for c in complete.split()]
    rules += [(name, "Validade", f"count(*) FILTER (WHERE {broken})") for name, broken in (below or {}).items()]
    rules += [(first, "Unicidade", f"count(*) FILTER (WHERE copies > 1 AND {key.split()[0]} IS NOT NULL)"), ("RowCount > 0", "Integridade", "0")]
    counted = f"(SELECT *, count(*) OVER (PARTITION BY part, {keys}) AS copies FROM ({rows}))"
    return " UNION ALL ".join(
        f"SELECT '{table}' AS source_table, part AS year, '{rule}' AS rule, '{category}' AS category, CASE WHEN {n} = 0 THEN 'Passed' ELSE 'Failed' END AS outcome, "
        f"CAST({n} AS BIGINT) AS failing_rows FROM {counted} GROUP BY part"
        for rule, category, n in rules
    )


_RELEASED = "CASE WHEN media_type = 'tv' THEN body->>'$.first_air_date' ELSE body->>'$.release_date' END"

# DuckDB SQL over the landed tables: rule results of the tables of titles and offers, by release year.
QUALITY_TITLE_TABLES_SQL = f"""WITH {_OFFERS_SQL}, {TITLES_SQL}, details AS (
    SELECT media_type, id, substring({_RELEASED}, 1, 4) AS part, CAST(body->>'$.runtime' AS INTEGER) AS runtime,
           CAST(body->>'$.number_of_seasons' AS INTEGER) AS number_of_seasons, CAST(body->>'$.number_of_episodes' AS INTEGER) AS number_of_episodes
    FROM title_docs WHERE {_GOOD_OFFERS} AND length({_RELEASED}) > 0
    QUALIFY row_number() OVER (PARTITION BY media_type, id ORDER BY fetched_at DESC, fetch_id DESC) = 1
), placed AS (SELECT o.*, coalesce(part, 'sem_ano') AS part FROM offers o LEFT JOIN details d USING (media_type, id)), unified AS (
    SELECT 'sem_ano' AS part, media_type, id, year, vote_average, popularity,
           CASE WHEN trim(title) <> '' THEN title WHEN media_type = 'tv' THEN rec->>'original_name' ELSE rec->>'original_title' END AS title FROM titles
) """ + " UNION ALL ".join(
    [_judged_sql("details_movie", "SELECT * FROM details WHERE media_type = 'movie'", "id", "id", {"runtime >= 0": "runtime < 0"})]
    + [_judged_sql("details_tv", "SELECT * FROM details WHERE media_type = 'tv'", "id", "id", {f"{c} >= 1": f"{c} < 1" for c in ("number_of_seasons", "number_of_episodes")})]
    + [
        _judged_sql(f"watch_providers_{m}", f"SELECT * FROM placed WHERE media_type = '{m}'", "id provider_id provider_name provider_type", "id provider_id provider_type", {"provider_type in [flatrate, rent, buy]": "provider_type NOT IN ('flatrate', 'rent', 'buy')"})
        for m in ("movie", "tv")
    ]
    + [
        _judged_sql(
            "discover_unified", "SELECT * FROM unified", "id media_type title year", "id media_type",
            {"media_type in [movie, tv]": "media_type NOT IN ('movie', 'tv')", "vote_average >= 0": "vote_average < 0", "vote_average <= 10": "vote_average > 10", "popularity >= 0": "popularity < 0"},
        )
    ]
)

_NAME_PT = "CASE WHEN english_name <> '' AND NOT starts_with(english_name, '[PT] ') THEN '[PT] ' || english_name ELSE nullif(english_name, '') END"

# DuckDB SQL over the landed tables: rule results of the reference lists and the titles in theaters.
QUALITY_REFERENCE_TABLES_SQL = " UNION ALL ".join(
    [
        _judged_sql("configuration_countries", f"SELECT *, 'sem_ano' AS part, {_NAME_PT} AS name_pt FROM country_list", "iso_3166_1 native_name english_name name_pt", "iso_3166_1"),
        _judged_sql(
            "configuration_languages",
            f"SELECT *, 'sem_ano' AS part, CASE WHEN iso_639_1 = 'pt' AND trim(name) <> '' THEN name ELSE {_NAME_PT} END AS name_pt FROM language_list",
            "iso_639_1 english_name name_pt", "iso_639_1",
        ),
        _judged_sql("now_playing_movie", f"SELECT *, 'sem_ano' AS part FROM ({INGEST_NOW_PLAYING_SQL})", "id theater_start_date theater_end_date", "id"),
    ]
    + [_judged_sql(f"genre_{m}", f"SELECT DISTINCT 'sem_ano' AS part, id, name FROM genre_list WHERE media_type = '{m}' AND id IS NOT NULL", "id name", "id") for m in ("movie", "tv")]
    + [
        _judged_sql(
            f"watch_providers_ref_{m}", f"SELECT 'sem_ano' AS part, provider_id, provider_name, {_canonical_sql('provider_name')} AS canonical_name FROM provider_list WHERE media_type = '{m}'",
            "provider_id provider_name canonical_name", "provider_id",
        )
        for m in ("movie", "tv")
    ]
)

_CHANGED_SQL = """changed AS (
    SELECT DISTINCT media_type, id FROM change_log
    WHERE CAST(changed_at AS DATE) BETWEEN DATE '2026-07-08' AND DATE '2026-07-14' AND id IS NOT NULL
), catalog AS (
    SELECT media_type, CAST(rec->>'id' AS BIGINT) AS id, list_sort(list(DISTINCT year)) AS years
    FROM recs WHERE rec->>'id' IS NOT NULL GROUP BY media_type, CAST(rec->>'id' AS BIGINT)
)"""

AMBIGUOUS_CHANGE_YEARS_SQL = "WITH " + _DISCOVER_RECS_SQL + ", " + _CHANGED_SQL + """
SELECT c.media_type, c.id, c.years FROM catalog c JOIN changed USING (media_type, id) WHERE len(c.years) >= 2
"""

APPLY_CHANGES_SQL = "WITH " + _DISCOVER_RECS_SQL + ", " + _CHANGED_SQL + """, release AS (
    SELECT media_type, id, CASE WHEN media_type = 'tv' THEN body->>'$.first_air_date' ELSE body->>'$.release_date' END AS d
    FROM title_docs
    WHERE status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
      AND fetched_at < TIMESTAMP '2026-07-15 00:00:00'
    QUALIFY row_number() OVER (PARTITION BY media_type, id ORDER BY fetched_at DESC, fetch_id DESC) = 1
)
SELECT c.media_type, c.id, c.years AS catalog_years, len(c.years) > 1 AS ambiguous,
       CASE WHEN length(trim(r.d)) > 0 THEN substring(r.d, 1, 4) END AS release_year
FROM catalog c JOIN changed USING (media_type, id) LEFT JOIN release r USING (media_type, id)
"""

DUPLICATE_TITLE_REPORT_SQL = """
WITH pages AS (
    SELECT media_type, req_year, body FROM title_pages
    WHERE feed = 'discover' AND status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
      AND json_type(body, '$.results') = 'ARRAY'
), recs AS (
    SELECT p.media_type, p.req_year AS year, CAST(r.value->>'id' AS BIGINT) AS id
    FROM pages p, json_each(p.body, '$.results') r WHERE r.value->>'id' IS NOT NULL
)
SELECT media_type, id, list_sort(list(DISTINCT year)) AS years, count(*) AS records
FROM recs GROUP BY media_type, id HAVING count(DISTINCT year) >= 2
"""


# ---------------------------------------------------------------------------------------------------
# Quality


def quality_results(lake: Lake) -> DataFrame:
    """Rule results per discover table and requested year (good records before dedup)."""
    recs = discover_records(lake.title_pages, keep_null_ids=True).withColumn(
        "source_table", F.concat(F.lit("discover_"), F.col("media_type"))
    )
    parts = []
    for media_type, title_col in (("movie", "title"), ("tv", "name")):
        rows = recs.where(F.col("media_type") == media_type).withColumnRenamed("title", title_col)
        parts.append(Q.evaluate(rows, Q.RULESETS[f"discover_{media_type}"], ["source_table", "year"]))
    return parts[0].unionByName(parts[1])


def stored_results(spark: SparkSession, tables_dir: str, results: DataFrame, database: str) -> DataFrame:
    """Stores rule results by table and year, over earlier ones of these, and returns those of this run.

    A missing year is stored as ``sem_ano``; each row carries the evaluation time, as São Paulo wall-clock time.
    """
    now = F.convert_timezone(F.lit("UTC"), F.lit(TIME_ZONE), F.lit(datetime.now(timezone.utc).replace(tzinfo=None)).cast("timestamp_ntz"))
    stamped = (
        results.withColumn("year", F.coalesce("year", F.lit(NO_YEAR)))
        .withColumn("datetime_process", now)
        .withColumn("source_database", F.lit(database))
    )
    out = lake_dir(spark, tables_dir, "data_quality")
    sinks.overwrite_partitions(stamped, out, ["source_table", "year"])
    # Years of earlier runs stay stored; this run reports its own.
    stored = spark.read.schema(stamped.schema).parquet(out).where(F.col("datetime_process") == now)
    return stored.select("source_table", "year", "rule", "category", "outcome", "failing_rows")


def evaluate_quality(spark: SparkSession, tables_dir: str, database: str = "catalog") -> DataFrame:
    """Evaluate the discover rulesets per table and requested year and store one row per rule.

    Results overwrite only their ``(source_table, year)`` partitions. Failed rules never stop the job.
    """
    return stored_results(spark, tables_dir, quality_results(Lake(spark, tables_dir)), database)


def quality_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed rules per table and year as a count and ``[category] rule`` lines."""
    results = quality_results(Lake(spark, tables_dir)).withColumn("year", F.coalesce("year", F.lit(NO_YEAR)))
    return Q.failure_digest(results)


def title_tables(lake: Lake) -> dict[str, DataFrame]:
    """The tables with a row for each title or offer, by name, each with its ``year``."""
    latest = lake.latest_details.select(
        "media_type", "id", "year", F.col("doc.runtime").alias("runtime"), F.col("doc.number_of_seasons").alias("number_of_seasons"), F.col("doc.number_of_episodes").alias("number_of_episodes")
    ).checkpoint(eager=True)
    offers = lake.offers().join(latest.select("media_type", "id", "year"), ["media_type", "id"], "left").checkpoint(eager=True)
    named = F.when(F.length(F.trim("title")) > 0, F.col("title")).otherwise(F.col("original_title"))
    # The unified table is reported as one, whatever the years of its titles.
    titles = lake.titles.select("media_type", "id", named.alias("title"), F.struct("year").alias("_own"), "vote_average", "popularity")
    tables = {"discover_unified": titles}
    for kind in ("movie", "tv"):
        tables |= {f"details_{kind}": latest.where(F.col("media_type") == kind), f"watch_providers_{kind}": offers.where(F.col("media_type") == kind)}
    return tables


def reference_tables(lake: Lake) -> dict[str, DataFrame]:
    """The reference lists and the titles in theaters, by name."""
    detect, translate = prefix_detector(), prefix_translator()
    providers = lake.table("provider_list").select("media_type", "provider_id", "provider_name", canonical_name("provider_name").alias("canonical_name"))
    tables = {
        "configuration_countries": localize_names(lake.countries, detect, translate),
        "configuration_languages": localize_names(lake.languages, detect, translate),
        "now_playing_movie": lake.now_playing,
    }
    for kind in ("movie", "tv"):
        tables |= {f"genre_{kind}": lake.genres.where(F.col("media_type") == kind), f"watch_providers_ref_{kind}": providers.where(F.col("media_type") == kind)}
    return tables


def judged(tables: dict[str, DataFrame], by_year: bool = True) -> DataFrame:
    """Every table's rule results, by its ``year`` where it has one."""
    parts = []
    for name, df in tables.items():
        rules, group = Q.rules_of(name), ["year"] if by_year else []
        if "_own" in df.columns:
            # Completeness of the title's own year is a rule, but no group.
            rows = df.withColumn("_group", F.lit(NO_YEAR)).withColumn("year", F.col("_own.year"))
            found = Q.evaluate(rows, rules, ["_group"] if by_year else []).withColumnRenamed("_group", "year")
        else:
            rows = df if "year" in df.columns else df.withColumn("year", F.lit(None).cast("string"))
            found = Q.evaluate(rows, rules, group)
        parts.append(found.select(F.lit(name).alias("source_table"), *group, "rule", "category", "outcome", "failing_rows"))
    return reduce(DataFrame.unionByName, parts)


def quality_title_tables(spark: SparkSession, tables_dir: str, database: str = "catalog") -> DataFrame:
    """Rule results of the detail, offer and unified tables by release year, stored like those of the discover tables."""
    return stored_results(spark, tables_dir, judged(title_tables(Lake(spark, tables_dir))), database)


def quality_reference_tables(spark: SparkSession, tables_dir: str, database: str = "catalog") -> DataFrame:
    """Rule results of the country, language, genre, provider and now-playing tables, stored likewise."""
    return stored_results(spark, tables_dir, judged(reference_tables(Lake(spark, tables_dir))), database)


def table_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule results of all these tables, each judged as a whole, also when it is empty."""
    lake = Lake(spark, tables_dir)
    return judged(title_tables(lake) | reference_tables(lake), by_year=False)


# ---------------------------------------------------------------------------------------------------
# Changes


def change_window(as_of: str) -> tuple:
    day = F.lit(as_of).cast("date")
    return F.date_sub(day, 7), F.date_sub(day, 1)


def changed_ids(lake: Lake, as_of: str) -> DataFrame:
    """Distinct non-NULL ``(media_type, id)`` changed in the seven days ending the day before ``as_of``."""
    start, end = change_window(as_of)
    log = lake.table("change_log")
    day = F.to_date("changed_at")
    return log.where(day.between(start, end) & F.col("id").isNotNull()).select("media_type", "id").distinct()


def weekly_change_list(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """The week's change list per media type, written as one UTF-8 JSON file per media type."""
    lake = Lake(spark, tables_dir)
    start, end = change_window(as_of)
    ids = changed_ids(lake, as_of)
    lists = ids.groupBy("media_type").agg(F.sort_array(F.collect_list("id")).alias("ids")).select(
        "media_type",
        F.date_format(start, "yyyy-MM-dd").alias("start_date"),
        F.date_format(end, "yyyy-MM-dd").alias("end_date"),
        "ids",
    )
    out = lake_dir(spark, tables_dir, "changes")
    sinks.write_json(lists.repartition("media_type", "start_date"), out, ["media_type", "start_date"])
    written = spark.read.schema(lists.schema).json(out).where(F.col("start_date") == F.date_format(start, "yyyy-MM-dd"))
    return written.select("media_type", "start_date", "end_date", "ids")


def catalog_years(lake: Lake) -> DataFrame:
    """Per catalog title: the sorted distinct requested years of its good discover records."""
    return lake.discover_records.groupBy("media_type", "id").agg(
        F.sort_array(F.collect_set("year")).alias("years"), F.count(F.lit(1)).alias("records")
    )


def duplicate_title_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles whose discover records sit under two or more requested years."""
    return catalog_years(Lake(spark, tables_dir)).where(F.size("years") >= 2).select("media_type", "id", "years", "records")


def ambiguous_change_years(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Changed ids of the week that the catalog holds under several requested years (audit list)."""
    lake = Lake(spark, tables_dir)
    hits = catalog_years(lake).where(F.size("years") >= 2).join(changed_ids(lake, as_of), ["media_type", "id"], "left_semi")
    audit = hits.select("media_type", "id", "years")
    out = lake_dir(spark, tables_dir, "audit", "ambiguous_changes")
    sinks.write_json(audit, out)
    return spark.read.schema(audit.schema).json(out)


def apply_changes(spark: SparkSession, tables_dir: str, as_of: str = AS_OF, refresh: bool = True) -> DataFrame:
    """Match the week's changed ids to the catalog and name the release-year partitions to rewrite.

    Changed ids outside the catalog are written to a discarded-ids audit list, ambiguous ones to an
    ambiguous-ids list. ``release_year`` comes from the latest good detail fetch before ``as_of``.
    With ``refresh`` the matched titles' details and offers are refreshed under their release year in the maintained
    tables; the partitions touched and the matched titles without details are written as further lists.
    """
    lake = Lake(spark, tables_dir)
    changed = changed_ids(lake, as_of)
    years = catalog_years(lake)
    matched = years.join(changed, ["media_type", "id"], "inner")
    discarded = changed.join(years, ["media_type", "id"], "left_anti")
    before = lake.detail_log.where(F.col("good") & (F.col("fetched_at") < F.lit(as_of).cast("date").cast("timestamp_ntz")))
    latest = before.groupBy("media_type", "id").agg(F.max(F.struct("fetched_at", "fetch_id", "date_text")).alias("l"))
    release = latest.select("media_type", "id", F.expr("CASE WHEN length(trim(l.date_text)) > 0 THEN substring(l.date_text, 1, 4) END").alias("release_year"))
    out = matched.join(release, ["media_type", "id"], "left").select(
        "media_type", "id", F.col("years").alias("catalog_years"), (F.size("years") > 1).alias("ambiguous"), "release_year"
    )
    audit = lake_dir(spark, tables_dir, "audit")
    sinks.write_json(discarded, f"{audit}/discarded_changes")
    sinks.write_json(out.where("ambiguous").select("media_type", "id", "catalog_years"), f"{audit}/ambiguous_matches")
    if refresh:
        touched, missing = refresh_changed(lake, matched, as_of)
        sinks.write_json(touched, f"{audit}/touched_partitions")
        sinks.write_json(missing, f"{audit}/titles_without_details")
    return out


def fetch_failure_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily counts of good, failed and malformed raw fetches per source and media type."""
    lake = Lake(spark, tables_dir)

    def report(df: DataFrame, source: str, ts: str) -> DataFrame:
        ok = F.col("status") == 200
        malformed = ok & ~is_json_object(F.col("body"))
        return df.groupBy("media_type", F.to_date(ts).alias("day")).agg(
            F.count(F.lit(1)).alias("total"), F.count_if(~ok).alias("failed"), F.count_if(malformed).alias("malformed")
        ).select(F.lit(source).alias("source"), "media_type", "day", "total", (F.col("total") - F.col("failed") - F.col("malformed")).alias("good"), "failed", "malformed")

    return (
        report(lake.title_docs, "title_docs", "fetched_at")
        .unionByName(report(lake.offer_docs, "offer_docs", "fetched_at"))
        .unionByName(report(lake.title_pages, "title_pages", "landed_at"))
    )


# ---------------------------------------------------------------------------------------------------
# Offers history and providers


def provider_name_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Provider ids seen under more than one name in good offer documents, with the latest name."""
    lake = Lake(spark, tables_dir)
    docs = with_offer_document(good_offer_fetches(lake.offer_docs))
    regions = docs.select("fetch_id", "fetched_at", F.explode(F.map_values("doc.results")).alias("r"))
    items = regions.select(
        "fetch_id", "fetched_at", F.explode(F.concat(*[F.coalesce(F.col("r")[k], F.array()) for k in OFFER_TYPES])).alias("e")
    ).select("fetch_id", "fetched_at", F.col("e.provider_id").alias("provider_id"), F.col("e.provider_name").alias("provider_name"))
    items = items.where(F.col("provider_id").isNotNull() & (F.length("provider_name") > 0))
    names = items.groupBy("provider_id", "provider_name").agg(F.max(F.struct("fetched_at", "fetch_id", "provider_name")).alias("seen"))
    agg = names.groupBy("provider_id").agg(
        F.sort_array(F.collect_list("provider_name")).alias("names"), F.max("seen").alias("latest")
    )
    return agg.where(F.size("names") >= 2).select("provider_id", "names", F.col("latest.provider_name").alias("latest_name"))


def offer_changes(spark: SparkSession, tables_dir: str, t0: str = OFFER_T0, t1: str = OFFER_T1) -> DataFrame:
    """Offers added and removed between the states at ``t0`` and ``t1``."""
    lake = Lake(spark, tables_dir)
    key = ["media_type", "id", "provider_type", "provider_id"]
    s0 = lake.offers(before=t0).select(*key, F.col("provider_name").alias("name0"))
    s1 = lake.offers(before=t1).select(*key, F.col("provider_name").alias("name1"))
    both = s0.join(s1, key, "full_outer")
    diff = both.where(F.col("name0").isNull() != F.col("name1").isNull())
    return diff.select(
        *key,
        F.coalesce("name1", "name0").alias("provider_name"),
        F.when(F.col("name1").isNotNull(), F.lit("added")).otherwise(F.lit("removed")).alias("change"),
    )


def now_showing_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movies in theaters now with their streaming and rent-or-buy offer counts."""
    lake = Lake(spark, tables_dir)
    offers = lake.offers().where(F.col("media_type") == "movie")
    counts = offers.groupBy("id").agg(
        F.count_if(F.col("provider_type") == "flatrate").alias("streaming_offers"),
        F.count_if(F.col("provider_type").isin("rent", "buy")).alias("rent_buy_offers"),
    )
    j = lake.now_playing.join(counts, "id", "left")
    return j.select(
        "id",
        "theater_start_date",
        "theater_end_date",
        F.coalesce("streaming_offers", F.lit(0)).cast("bigint").alias("streaming_offers"),
        F.coalesce("rent_buy_offers", F.lit(0)).cast("bigint").alias("rent_buy_offers"),
    )


def provider_catalog_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per canonical platform and media type: titles by streaming, by rent or buy, and catalog share."""
    from cinelake.operators.offers import provider_lists

    lake = Lake(spark, tables_dir)
    lists = provider_lists(lake.offers(), lake.providers)
    names = lists.select("media_type", "id", "group", F.explode(F.array_distinct("names")).alias("canonical_name"))
    per = names.groupBy("media_type", "canonical_name").agg(
        F.count_distinct(F.when(F.col("group") == "streaming", F.col("id"))).alias("streaming_titles"),
        F.count_distinct(F.when(F.col("group") == "rent_buy", F.col("id"))).alias("rent_buy_titles"),
        F.count_distinct("id").alias("_any"),
    )
    catalog = lake.titles.groupBy("media_type").agg(F.count(F.lit(1)).alias("_catalog"))
    j = per.join(F.broadcast(catalog), "media_type", "left")
    return j.select(
        "media_type", "canonical_name", "streaming_titles", "rent_buy_titles", (F.col("_any") / F.col("_catalog")).cast("double").alias("share")
    )


# ---------------------------------------------------------------------------------------------------
# Title statistics


def genre_year_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per media type, genre and release year: titles, mean vote and summed popularity."""
    lake = Lake(spark, tables_dir)
    t = lake.titles.select(
        "media_type",
        F.explode(F.array_distinct("genre_ids")).alias("genre_id"),
        F.expr("CASE WHEN length(release_date) > 0 THEN substring(release_date, 1, 4) END").alias("release_year"),
        "vote_average",
        "popularity",
    )
    names = lake.genres.groupBy("media_type", F.col("id").alias("genre_id")).agg(F.min("name").alias("genre_name"))
    j = t.join(names, ["media_type", "genre_id"], "left")
    return j.groupBy("media_type", "genre_id", "release_year").agg(
        F.first("genre_name").alias("genre_name"),
        F.count(F.lit(1)).alias("titles"),
        F.avg("vote_average").alias("avg_vote"),
        F.sum("popularity").alias("popularity_sum"),
    ).select("media_type", "genre_id", "genre_name", "release_year", "titles", "avg_vote", "popularity_sum")


def popularity_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate popularity quartiles and 99th percentile per media type and requested year.

    ``percentile_approx`` keeps a bounded sketch per group and merges sketches across partitions, so
    a large group is never sorted in one task; rank error is at most ``1 / accuracy`` of the group.
    """
    d = Lake(spark, tables_dir).discover.where(F.col("popularity").isNotNull())
    q = d.groupBy("media_type", "year").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("popularity", [0.25, 0.5, 0.75, 0.99], accuracy).alias("q")
    )
    return q.select("media_type", "year", "n", *[F.col("q")[i].alias(name) for i, name in enumerate(["p25", "p50", "p75", "p99"])])
