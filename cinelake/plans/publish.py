"""Publishes every table of the lake under a registered name, readable in any session that shares the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.operators.detail_store import NO_YEAR
from cinelake.operators.details import parse_details
from cinelake.plans.catalog import INGEST_NOW_PLAYING_SQL, TITLES_SQL, _OFFERS_SQL
from cinelake.plans.lake import Lake
from cinelake.session import lake_dir
from cinelake.sources import sinks

_RELEASED = "CASE WHEN media_type = 'tv' THEN body->>'$.first_air_date' ELSE body->>'$.release_date' END"

# DuckDB SQL over the landed tables: the partitions and row counts of all published tables, for the default environment.
PUBLISH_TABLES_SQL = f"""WITH {TITLES_SQL}, {_OFFERS_SQL}, details AS (
    SELECT media_type, id, substring({_RELEASED}, 1, 4) AS year FROM title_docs
    WHERE status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AND length({_RELEASED}) > 0
    QUALIFY row_number() OVER (PARTITION BY media_type, id ORDER BY fetched_at DESC, fetch_id DESC) = 1
), parts AS (
    SELECT 'discover_' || media_type AS name, coalesce(nullif(year, ''), 'sem_ano') AS part FROM first_per_year
    UNION ALL SELECT 'details_' || media_type, year FROM details
    UNION ALL SELECT 'watch_providers_' || o.media_type, coalesce(year, 'sem_ano') FROM offers o LEFT JOIN details USING (media_type, id)
    UNION ALL SELECT 'discover_unified', media_type || '/' || coalesce(nullif(year, ''), 'sem_ano') FROM titles
    UNION ALL SELECT DISTINCT ON (media_type, provider_id) 'watch_providers_ref_' || media_type, '' FROM provider_list
    UNION ALL SELECT 'genre_' || media_type, '' FROM (SELECT DISTINCT media_type, id, name FROM genre_list WHERE id IS NOT NULL)
    UNION ALL SELECT 'configuration_languages', '' FROM language_list
    UNION ALL SELECT 'configuration_countries', '' FROM country_list
    UNION ALL SELECT 'now_playing_movie', '' FROM ({INGEST_NOW_PLAYING_SQL})
)
SELECT name || '_dev' AS table_name, part AS partition_value, count(*) AS row_count FROM parts GROUP BY ALL
"""


def lake_tables(lake: Lake) -> dict[str, tuple[DataFrame, list[str]]]:
    """Every table by name, with its partition columns."""
    details = parse_details(lake.latest_details).checkpoint(eager=True)
    offers = lake.offers().join(details.select("media_type", "id", "year"), ["media_type", "id"], "left")

    def by_year(df: DataFrame) -> DataFrame:
        return df.withColumn("year", F.when(F.length("year") > 0, F.col("year")).otherwise(F.lit(NO_YEAR)))

    tables = {
        "discover_unified": (by_year(lake.titles), ["media_type", "year"]),
        "configuration_languages": (lake.languages, []),
        "configuration_countries": (lake.countries, []),
        "now_playing_movie": (lake.now_playing, []),
    }
    for kind in ("movie", "tv"):
        dated = {"discover": lake.discover, "details": details, "watch_providers": offers}
        plain = {"watch_providers_ref": lake.providers, "genre": lake.genres}
        tables |= {f"{name}_{kind}": (by_year(df.where(F.col("media_type") == kind)), ["year"]) for name, df in dated.items()}
        tables |= {f"{name}_{kind}": (df.where(F.col("media_type") == kind), []) for name, df in plain.items()}
    return tables


def publish_tables(spark: SparkSession, tables_dir: str, env: str = "dev") -> DataFrame:
    """Builds, writes and registers all tables of environment ``env`` and counts what a new session reads by their names.

    A table that comes out empty keeps the data published before.
    """
    reader = spark.newSession()
    counts = []
    for name, (df, by) in lake_tables(Lake(spark, tables_dir)).items():
        path = lake_dir(spark, tables_dir, "published", env, name)
        sinks.publish(df, path, by)
        if not sinks.path_exists(spark, path):
            continue
        full = sinks.register_table(spark, name, path, df.schema, by, env)
        part = F.concat_ws("/", *by) if by else F.lit("")
        found = reader.table(full).groupBy(part.alias("partition_value")).agg(F.count(F.lit(1)).alias("row_count"))
        counts += [(full, r["partition_value"], r["row_count"]) for r in found.collect()]
    return spark.createDataFrame(counts, "table_name string, partition_value string, row_count bigint")
