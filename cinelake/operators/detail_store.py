"""The maintained tables of titles: localized details and watch offers, each title under its release year.

Both hold the latest state of every title. A batch of fetches replaces the rows of its titles, wherever they lie; only
partitions that lose or gain rows are rewritten. Applying a batch again changes nothing, and writes nothing.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake import schemas
from cinelake.operators import incremental
from cinelake.operators.dedupe import latest_fetch
from cinelake.operators.details import parse_details
from cinelake.operators.localize import Detector, Translator, localize_texts, prefix_detector, prefix_translator
from cinelake.operators.offers import document_offers
from cinelake.session import stored
from cinelake.sources import sinks
from cinelake.sources.landed import detail_index, with_detail_document, with_offer_document

TITLE = ["media_type", "id"]
PARTITION = ["media_type", "year"]
#: Partition of titles whose release year is not known.
NO_YEAR = "sem_ano"
OFFER_ROWS = (
    "id bigint, provider_type string, provider_id int, provider_name string, updated_date date, fetched_at timestamp_ntz, "
    "media_type string, year string"
)


def _parsed(fetches: DataFrame) -> DataFrame:
    return parse_details(with_detail_document(fetches), keep=("fetched_at",))


@cache
def _details_schema(spark: SparkSession):
    nothing = detail_index(spark.createDataFrame([], schemas.LANDED_TABLES["title_docs"]))
    rows = localize_texts(_parsed(nothing), prefix_detector(), prefix_translator()).withColumn("months", F.lit(0))
    return rows.select(*[c for c in rows.columns if c not in PARTITION], *PARTITION).schema


def read_details(spark: SparkSession, path: str) -> DataFrame:
    """The stored detail rows, one per title; none before the first batch."""
    return sinks.read_or_empty(spark, path, _details_schema(spark))


def merge_details(
    spark: SparkSession, path: str, fetches: DataFrame, detect: Detector, translate: Translator, processed_on: str | None = None, again: bool = False
) -> DataFrame:
    """Applies good, dated detail fetches (see ``landed.detail_index``) to the table at ``path``.

    Each title takes its latest fetch of the batch, unless the table already holds that one or a later one; ``again``
    takes it in any case. Texts that are new or have changed go to ``translate``, each once; the others keep their
    translation. ``months`` counts the batches that changed a title, ``texts_sent`` the texts sent for it, over all
    batches. ``processed_on`` replaces the day of the fetch as ``processed_date``. Returns the title, year and fetch of
    the rows written.
    """
    held = read_details(spark, path)
    known = held.select(*TITLE, F.struct("fetched_at", "fetch_id").alias("_held"), F.col("months").alias("_months"), F.col("texts_sent").alias("_sent"))
    newer = F.col("_held").isNull() | F.lit(again) | (F.struct("fetched_at", "fetch_id") > F.col("_held"))
    chosen = latest_fetch(fetches).join(known.select(*TITLE, "_held"), TITLE, "left").where(newer).drop("_held")
    if processed_on is not None:
        chosen = chosen.withColumn("processed_date", F.lit(processed_on).cast("date"))
    parsed = stored(_parsed(chosen), "parsed-details")
    if parsed.isEmpty():
        return parsed.select(*TITLE, "year", "fetch_id")
    rows = localize_texts(parsed, detect, translate, held).join(known.drop("_held"), TITLE, "left")
    rows = rows.withColumn("months", F.coalesce("_months", F.lit(0)) + 1).withColumn("texts_sent", F.coalesce("_sent", F.lit(0)) + F.col("texts_sent"))
    incremental.replace_groups(spark, path, rows, parsed.select(*TITLE), TITLE, PARTITION, _details_schema(spark))
    return parsed.select(*TITLE, "year", "fetch_id")


def read_offers(spark: SparkSession, path: str) -> DataFrame:
    """The stored offer rows: title, offer type and provider."""
    return sinks.read_or_empty(spark, path, spark.createDataFrame([], OFFER_ROWS).schema)


def merge_offers(spark: SparkSession, path: str, fetches: DataFrame, years: DataFrame, region: str = "BR", processed_on: str | None = None) -> None:
    """Replaces the offers of every title in ``fetches`` (good ones, see ``landed.offer_index``) by those of its latest fetch.

    A title whose latest fetch lists nothing in ``region`` loses its rows. ``years`` gives the release year of each
    title; the others lie in a partition of their own.
    """
    latest = stored(latest_fetch(fetches).join(years.select(*TITLE, "year"), TITLE, "left"), "latest-offers")
    rows = document_offers(with_offer_document(latest), region).join(latest.select(*TITLE, "year"), TITLE)
    updated = F.col("updated_date") if processed_on is None else F.lit(processed_on).cast("date")
    rows = rows.withColumn("year", F.coalesce("year", F.lit(NO_YEAR))).withColumn("updated_date", updated)
    kind = read_offers(spark, path).schema
    incremental.replace_groups(spark, path, rows.select(*kind.names), latest.select(*TITLE), TITLE, PARTITION, kind)
