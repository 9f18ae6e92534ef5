"""Refresh of changed titles while the change log arrives as a stream, merged into the maintained tables.

Each micro-batch is applied as a whole and recorded last, so a batch that is replayed after a stop finds its record and
does nothing; one that stopped midway is applied again, which gives the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinelake.operators import detail_store as S
from cinelake.operators import quality as Q
from cinelake.operators.localize import prefix_detector, prefix_translator
from cinelake.sources import sinks
from cinelake.streaming.jobs import file_stream, start_batches

SEEN = "media_type string, id bigint, last_seen timestamp_ntz"


class ChangeRefresh:
    """The tables that a stream of changes keeps: details, offers, when a title was last seen to change, and lists to check.

    - ``unknown``: changed ids outside the catalog; ``without_details``: catalog ids for which no details were found.
    - ``quality``: rule results of the release years that a batch touched.
    """

    def __init__(self, spark: SparkSession, root: str, catalog: DataFrame, details: DataFrame, offers: DataFrame, region: str = "BR"):
        self.spark, self.root, self.region = spark, root, region
        self.catalog, self.detail_log, self.offer_log = catalog, details, offers

    def seen(self, before: int | None = None) -> DataFrame:
        """The latest change of each title that was applied, in batches before ``before``."""
        rows = sinks.read_or_empty(self.spark, f"{self.root}/seen", T.StructType.fromDDL(f"{SEEN}, _batch bigint"))
        rows = rows if before is None else rows.where(F.col("_batch") < before)
        return rows.groupBy(*S.TITLE).agg(F.max("last_seen").alias("last_seen"))

    def _record(self, rows: DataFrame, name: str, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(f"{self.root}/{name}/_batch={batch_id}")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if sinks.path_exists(self.spark, f"{self.root}/seen/_batch={batch_id}/_SUCCESS"):
            return
        latest = batch.where("id is not null").groupBy(*S.TITLE).agg(F.max("seen_at").alias("last_seen"))
        changed = latest.join(self.catalog.withColumn("_known", F.lit(True)), S.TITLE, "left").checkpoint(eager=True)
        self._record(changed.where("_known is null").select(*S.TITLE), "unknown", batch_id)
        # A change seen before the latest one applied to its title brings nothing new.
        held = self.seen(batch_id).withColumnRenamed("last_seen", "_held")
        known = changed.where("_known").drop("_known").join(held, S.TITLE, "left").where(F.col("_held").isNull() | (F.col("last_seen") > F.col("_held"))).drop("_held")

        def as_known(log: DataFrame, titles: DataFrame) -> DataFrame:
            return log.join(titles, S.TITLE).where(F.col("fetched_at") <= F.col("last_seen")).drop("last_seen")

        details = f"{self.root}/details"
        written = S.merge_details(self.spark, details, as_known(self.detail_log, known), prefix_detector(), prefix_translator())
        stored = S.read_details(self.spark, details)
        found = known.join(stored, S.TITLE, "left_semi").checkpoint(eager=True)
        S.merge_offers(self.spark, f"{self.root}/offers", as_known(self.offer_log, found), stored, self.region)
        self._record(known.join(found, S.TITLE, "left_anti").select(*S.TITLE), "without_details", batch_id)
        years = stored.join(written.select(*S.PARTITION).distinct(), S.PARTITION, "left_semi")
        results = [Q.evaluate(years.where(F.col("media_type") == kind), Q.rules_of(f"details_{kind}"), S.PARTITION) for kind in ("movie", "tv")]
        self._record(results[0].unionByName(results[1]), "quality", batch_id)
        self._record(found.select(*S.TITLE, "last_seen"), "seen", batch_id)

    def titles(self) -> DataFrame:
        """Every title with stored details, its number of offers and its latest change."""
        offers = S.read_offers(self.spark, f"{self.root}/offers").groupBy(*S.TITLE).agg(F.count(F.lit(1)).alias("offers"))
        rows = S.read_details(self.spark, f"{self.root}/details").join(self.seen(), S.TITLE).join(offers, S.TITLE, "left")
        return rows.select(*S.TITLE, "year", "fetch_id", F.coalesce("offers", F.lit(0)).alias("offers"), "last_seen")


def stream_refresh(spark: SparkSession, source_dir: str, schema: T.StructType, catalog: DataFrame, details: DataFrame, offers: DataFrame, state_dir: str) -> DataFrame:
    """Applies the change-log files in ``source_dir`` that have not been applied yet, and returns the titles kept.

    ``catalog`` names the titles that count. ``details`` and ``offers`` are the good fetches to take them from: those
    known when a change was seen.
    """
    job = ChangeRefresh(spark, state_dir, catalog, details, offers)
    start_batches(file_stream(spark, source_dir, schema), job.apply, f"{state_dir}/checkpoint")
    return job.titles()
