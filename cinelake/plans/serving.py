"""The serving-table job and the jobs that read it (display rows, searches)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.operators import pools
from cinelake.operators.details import parse_details
from cinelake.operators.display import format_records, sample_pool, searched_first
from cinelake.operators.localize import localize_names, localize_texts, prefix_detector, prefix_translator
from cinelake.operators.requests import positive_terms
from cinelake.operators.unify import build_unified as unify
from cinelake.plans.lake import AS_OF, Lake
from cinelake.session import lake_dir, stored
from cinelake.sources import sinks


def _serving(lake: Lake) -> tuple[DataFrame, DataFrame]:
    titles = stored(lake.titles, "titles")
    backends = prefix_detector(), prefix_translator()
    details = stored(localize_texts(stored(parse_details(lake.latest_details), "details"), *backends), "localized-details")
    languages, countries = (localize_names(names, *backends) for names in (lake.languages, lake.countries))
    table = unify(titles, details, lake.offers(), lake.providers, lake.genres, languages, countries, lake.now_playing)
    return titles, table


def serving_table(lake: Lake) -> DataFrame:
    """The serving-table plan over one catalog folder.

    Texts and names without a Portuguese version are translated. Deduplicated titles and parsed latest details feed several branches of the join (the main chain,
    related-title and label resolution); both are written once to the shared folder, so the JSON documents are parsed once and the branches read the stored rows.
    """
    return _serving(lake)[1]


def build_unified(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and publish the serving table, partitioned by ``(media_type, year)``.

    Rows are written sorted by popularity inside each file. Empty input keeps the previous
    table. Returns the published table as read back.
    """
    lake = Lake(spark, tables_dir)
    out = lake_dir(spark, tables_dir, "discover_unified")
    titles, table = _serving(lake)
    sinks.publish(table, out, ["media_type", "year"], probe=titles, order=(F.col("popularity").desc_nulls_last(),))
    stored = spark.read.schema(table.schema).parquet(out)
    stored.createOrReplaceTempView("discover_unified")
    return stored.select(*table.columns)


def display_rows(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Every serving row formatted for display as of ``as_of``."""
    return format_records(serving_table(Lake(spark, tables_dir)), as_of)


def search_titles(spark: SparkSession, tables_dir: str, seed: str = "catalog", as_of: str = AS_OF) -> DataFrame:
    """Answer every logged search over the serving table: filter by its predicate (over all
    columns), take the popular pool, keep a seeded sample of the requested size in popularity order, and format display rows with searched terms first."""
    lake = Lake(spark, tables_dir)
    serving = stored(serving_table(lake), "serving-rows")
    log = lake.table("search_log").where(F.col("action") == "search")
    limit = F.least(F.greatest(F.coalesce(F.col("limit_n"), F.lit(15)), F.lit(1)), F.lit(15))
    reqs = log.select("request_id", pools.pool_size(F.col("limit_n")).alias("pool"), limit.alias("limit"), "where_clause")
    pool = pools.candidate_pools(reqs.select("request_id", "pool", "where_clause"), serving)
    chosen = sample_pool(pool.join(reqs.select("request_id", "limit"), "request_id"), "limit", seed)
    terms = positive_terms(log.select("request_id", "user_id", "where_clause")).groupBy("request_id").agg(
        F.collect_set(F.when(F.col("field") == "genre_names", F.col("term"))).alias("genre_terms"),
        F.collect_set(F.when(F.col("field") == "streaming_providers", F.col("term"))).alias("provider_terms"),
    )
    none = F.array().cast("array<string>")
    asked = chosen.select("request_id", "position", "media_type", "id").join(terms, "request_id", "left")
    asked = asked.withColumns({name: F.coalesce(name, none) for name in ("genre_terms", "provider_terms")})
    asked = stored(asked, "search-results")
    # Many searches find the same titles, so each title is formatted once.
    cards = format_records(serving.join(asked.select("media_type", "id").distinct(), ["media_type", "id"], "left_semi"), as_of)
    rows = searched_first(asked.join(cards, ["media_type", "id"]), "genre_terms", "provider_terms")
    return rows.select("request_id", "position", *cards.columns)
