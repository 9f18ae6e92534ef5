"""Shared inputs of the catalog jobs, derived lazily from the landed tables.

``Lake(spark, tables_dir)`` names each landed table and the typed views every job builds on
(typed discover rows, deduplicated titles, latest details, exploded offers, dimensions). Nothing is
computed until a job runs an action; Catalyst prunes the columns each job does not use.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.operators import dedupe, ingest, offers
from cinelake.sources.landed import detail_index, discover_records, read_table, with_detail_document

# Reporting parameters of the scheduled runs, used when a job is called without them: the reporting
# day, the instant for point-in-time views, the cut between stored and incoming fetches, and the
# requested year of the monthly refresh.
AS_OF = "2026-07-15"
AS_OF_TIME = "2026-07-01 00:00:00"
CUTOFF = "2026-10-01 00:00:00"
REFRESH_YEAR = "2024"


class Lake:
    """Landed tables of one catalog folder and the typed views derived from them."""

    def __init__(self, spark: SparkSession, tables_dir: str, region: str = "BR", target_language: str = "pt"):
        self.spark = spark
        self.tables_dir = tables_dir
        self.region = region
        self.target_language = target_language
        self._tables: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        """A landed table, read once per ``Lake``."""
        if name not in self._tables:
            self._tables[name] = read_table(self.spark, self.tables_dir, name)
        return self._tables[name]

    # -- raw ---------------------------------------------------------------------------------------
    @property
    def title_pages(self) -> DataFrame:
        return self.table("title_pages")

    @property
    def title_docs(self) -> DataFrame:
        return self.table("title_docs")

    @property
    def offer_docs(self) -> DataFrame:
        return self.table("offer_docs")

    # -- typed -------------------------------------------------------------------------------------
    @cached_property
    def discover_records(self) -> DataFrame:
        """Every good discover record (no dedup), ``year`` = requested year."""
        return discover_records(self.title_pages)

    @cached_property
    def discover(self) -> DataFrame:
        """The typed discover table: first landed record per ``(media_type, year, id)``."""
        return ingest.typed_discover(self.discover_records, self.target_language)

    @cached_property
    def titles(self) -> DataFrame:
        """One discover row per ``(media_type, id)``."""
        return dedupe.dedupe_titles(self.discover)

    @cached_property
    def detail_log(self) -> DataFrame:
        """The detail fetch log with validity, release date text and processed date (body raw)."""
        return detail_index(self.title_docs)

    @cached_property
    def details(self) -> DataFrame:
        """Good detail fetches (any release date), parsed."""
        return with_detail_document(self.detail_log.where("good"))

    @cached_property
    def latest_details(self) -> DataFrame:
        """Latest good detail document per title among those with a known release date.

        The latest fetch is chosen on the raw log; only the winners are parsed in full.
        """
        dated = self.detail_log.where(F.col("good") & (F.length("date_text") > 0))
        latest = dedupe.latest_details(dated.withColumn("year", F.substring("date_text", 1, 4)))
        return with_detail_document(latest)

    @cached_property
    def newest_details(self) -> DataFrame:
        """Latest good detail document per title, with or without a release date."""
        good = self.detail_log.where("good").withColumn("year", F.substring("date_text", 1, 4))
        return with_detail_document(dedupe.latest_details(good))

    def offers(self, before=None, until_date=None) -> DataFrame:
        """Exploded offers of each title's latest good offer fetch (optionally only fetches before a time)."""
        return offers.explode_offers(self.offer_docs, self.region, before=before, until_date=until_date)

    @cached_property
    def providers(self) -> DataFrame:
        return ingest.provider_dimension(self.table("provider_list"), self.region)

    @cached_property
    def genres(self) -> DataFrame:
        return ingest.genre_dimension(self.table("genre_list"))

    @cached_property
    def languages(self) -> DataFrame:
        return ingest.language_dimension(self.table("language_list"), self.target_language)

    @cached_property
    def countries(self) -> DataFrame:
        return ingest.country_dimension(self.table("country_list"))

    @cached_property
    def now_playing(self) -> DataFrame:
        return ingest.now_playing_snapshot(self.title_pages)
