"""Backfill of the typed discover table from landed pages, in units of one media type and year."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.operators.dedupe import keep_best
from cinelake.operators.ingest import typed_discover
from cinelake.plans.lake import Lake
from cinelake.plans.maintenance import LEDGER_SCHEMA, run_backfill
from cinelake.schemas import TITLE_RECORD
from cinelake.session import lake_dir
from cinelake.sources import sinks
from cinelake.sources.landed import current_pages, read_json_pages, record_columns

JOB = "discover"

# DuckDB SQL over the landed tables: state and size of every unit from 2000 to 2026.
BACKFILL_DISCOVER_SQL = """
WITH units AS (
    SELECT m AS media_type, CAST(y AS VARCHAR) AS year, m || ':' || CAST(y AS VARCHAR) AS unit FROM range(2000, 2027) r(y), (VALUES ('movie'), ('tv')) t(m)
), kept AS (
    SELECT DISTINCT unnest(completed) AS unit FROM backfill_marks WHERE job = 'discover' AND start_year = 2000 AND end_year = 2026
), good AS (
    SELECT media_type, req_year AS year, page, page_uid, landed_at, body, CAST(body->>'$.total_pages' AS INTEGER) AS total FROM title_pages
    WHERE feed = 'discover' AND status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AND json_type(body, '$.results') = 'ARRAY'
), latest AS (
    SELECT *, first_value(total) OVER (PARTITION BY media_type, year ORDER BY landed_at DESC, page_uid DESC) AS last_total FROM good
), pages AS (
    SELECT * FROM latest WHERE last_total IS NULL OR page <= last_total
    QUALIFY row_number() OVER (PARTITION BY media_type, year, page ORDER BY landed_at DESC, page_uid DESC) = 1
), found AS (SELECT media_type, year, count(*) AS pages FROM pages GROUP BY ALL), ids AS (
    SELECT media_type, year, count(DISTINCT CAST(r.value->>'id' AS BIGINT)) AS records FROM pages, json_each(body, '$.results') r GROUP BY ALL
)
SELECT unit, CASE WHEN k.unit IS NOT NULL THEN 'kept' WHEN pages > 0 THEN 'done' ELSE 'failed' END AS state,
       CASE WHEN k.unit IS NULL THEN coalesce(pages, 0) ELSE 0 END AS pages, CASE WHEN k.unit IS NULL THEN coalesce(records, 0) ELSE 0 END AS records
FROM units u LEFT JOIN kept k USING (unit) LEFT JOIN found USING (media_type, year) LEFT JOIN ids USING (media_type, year)
"""


class DiscoverBackfill:
    """Writes units of the discover table: their pages as JSON files, and the typed rows loaded from these."""

    def __init__(self, lake: Lake, root: str, table: str = "discover_backfill"):
        self.spark, self.pages, self.name = lake.spark, lake.title_pages, table
        self.pages_path, self.table_path = f"{root}/pages", f"{root}/titles"
        self.schema = None

    def write(self, *units: str) -> list[str]:
        """Rebuilds ``units`` (``movie:2024``) and returns those that had pages. Other partitions stay as they are."""
        unit = F.concat("media_type", F.lit(":"), "year")
        named = self.pages.where(F.concat("media_type", F.lit(":"), "req_year").isin(*units))
        latest = keep_best(current_pages(named, JOB), ["media_type", "req_year", "page"], [F.col("landed_at").desc(), F.col("page_uid").desc()])
        text = F.concat(F.lit('{"page": '), "page", F.lit(', "results": ['), F.array_join("env.results", ","), F.lit("]}"))
        # One row is one page; the whole year is replaced, so pages of a longer earlier run go.
        pages = latest.select(text.alias("value"), "media_type", F.col("req_year").alias("year")).checkpoint(eager=True)
        pages.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("maxRecordsPerFile", 1).partitionBy("media_type", "year").text(self.pages_path)
        finished = [r["unit"] for r in pages.select(unit.alias("unit")).distinct().collect()]
        if finished:
            records = read_json_pages(self.spark, self.pages_path, TITLE_RECORD).withColumn("year", F.col("year").cast("string"))
            records = records.where(unit.isin(*finished) & F.col("rec.id").isNotNull())
            rows = typed_discover(records.select("media_type", "year", *record_columns(), F.col("page").alias("page_uid"), F.lit(None).alias("landed_at"), F.col("position").alias("pos")))
            rows = rows.withColumnRenamed("page_uid", "page").withColumnRenamed("pos", "position")
            self.schema = rows.schema
            sinks.overwrite_partitions(rows, self.table_path, ["media_type", "year"])
        return finished

    def sizes(self) -> DataFrame:
        """``unit, pages, records`` of all that is stored."""
        unit = F.concat("media_type", F.lit(":"), F.col("year").cast("string")).alias("unit")
        pages = self.spark.read.option("wholetext", True).text(self.pages_path).groupBy(unit).agg(F.count(F.lit(1)).alias("pages"))
        sinks.register_table(self.spark, self.name, self.table_path, self.schema, ["media_type", "year"])
        return pages.join(self.spark.table(self.name).groupBy(unit).agg(F.count(F.lit(1)).alias("records")), "unit", "left")


def backfill_discover(spark: SparkSession, tables_dir: str, start_year: int = 2000, end_year: int = 2026) -> DataFrame:
    """Rebuilds the years of the discover table that the job's checkpoint does not name as complete.

    All units run together; if that fails they run one by one, and a unit that fails then stops no other. Returns every
    unit with its state: ``kept`` from before, ``done``, or ``failed`` for want of pages.
    """
    lake, root = Lake(spark, tables_dir), lake_dir(spark, tables_dir, f"backfill_{uuid.uuid4().hex}")
    marks = lake.table("backfill_marks").select(*LEDGER_SCHEMA.names)
    marks.write.parquet(f"{root}/marks")
    job = DiscoverBackfill(lake, root)
    ran = run_backfill(spark, f"{root}/marks", JOB, start_year, end_year, job.write, together=2 * (end_year - start_year + 1))
    states = {unit: state for state, units in ran.items() for unit in units}
    units = [(f"{m}:{y}", states.get(f"{m}:{y}", "kept")) for y in range(end_year, start_year - 1, -1) for m in ("movie", "tv")]
    rows = spark.createDataFrame(units, "unit string, state string")
    sizes = job.sizes() if ran["done"] else spark.createDataFrame([], "unit string, pages bigint, records bigint")
    return rows.join(sizes, "unit", "left").select("unit", "state", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("pages", "records")])
