"""Table-maintenance jobs: duplicate repair, detail upserts, offer replacement, column migration,
backfill resume."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinelake.operators import incremental as M
from cinelake.operators.dedupe import keep_best, latest_fetch
from cinelake.operators.offers import document_offers, good_offer_fetches
from cinelake.plans.lake import CUTOFF, Lake
from cinelake.session import lake_dir
from cinelake.sources import sinks
from cinelake.sources.landed import with_offer_document

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("popularity", T.DoubleType()),
        T.StructField("page_uid", T.LongType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("media_type", T.StringType()),
        T.StructField("year", T.StringType()),
    ]
)

DETAIL_ROW_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("fetch_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("media_type", T.StringType()),
        T.StructField("year", T.StringType()),
    ]
)

OFFER_ROW_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("provider_type", T.StringType()),
        T.StructField("provider_id", T.IntegerType()),
        T.StructField("provider_name", T.StringType()),
        T.StructField("updated_date", T.DateType()),
        T.StructField("media_type", T.StringType()),
        T.StructField("month", T.StringType()),
    ]
)

# DuckDB SQL over the landed tables stating what the maintenance jobs return for their defaults
# (cutoff 2026-10-01 00:00:00, region BR).
REPAIR_DUPLICATES_SQL = """
WITH pages AS (
    SELECT page_uid, media_type, req_year, body FROM title_pages
    WHERE feed = 'discover' AND status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
      AND json_type(body, '$.results') = 'ARRAY'
), recs AS (
    SELECT p.media_type, p.req_year AS year, CAST(r.value->>'id' AS BIGINT) AS id, CAST(r.value->>'popularity' AS DOUBLE) AS popularity,
           p.page_uid, CAST(r.key AS INTEGER) AS pos
    FROM pages p, json_each(p.body, '$.results') r WHERE r.value->>'id' IS NOT NULL
), dirty AS (
    SELECT media_type, year, max(n) > 1 AS dirty FROM (SELECT media_type, year, id, count(*) AS n FROM recs GROUP BY media_type, year, id)
    GROUP BY media_type, year
)
SELECT r.media_type, r.year, r.id, r.popularity, r.page_uid, d.dirty
FROM recs r JOIN dirty d ON d.media_type = r.media_type AND d.year IS NOT DISTINCT FROM r.year
QUALIFY row_number() OVER (PARTITION BY r.media_type, r.year, r.id ORDER BY r.popularity DESC NULLS LAST, r.page_uid, r.pos) = 1
"""

UPSERT_DETAILS_SQL = """
WITH dated AS (
    SELECT fetch_id, media_type, id, fetched_at,
           CASE WHEN media_type = 'tv' THEN body->>'$.first_air_date' ELSE body->>'$.release_date' END AS d
    FROM title_docs WHERE status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
), rows_ AS (SELECT *, substring(d, 1, 4) AS year FROM dated WHERE length(d) > 0),
existing AS (
    SELECT media_type, year, id, fetch_id FROM rows_ WHERE fetched_at < TIMESTAMP '2026-10-01 00:00:00'
    QUALIFY row_number() OVER (PARTITION BY media_type, id ORDER BY fetched_at DESC, fetch_id DESC) = 1
), batch AS (
    SELECT media_type, year, id, fetch_id FROM rows_ WHERE fetched_at >= TIMESTAMP '2026-10-01 00:00:00'
    QUALIFY row_number() OVER (PARTITION BY media_type, id ORDER BY fetched_at DESC, fetch_id DESC) = 1
), touched AS (SELECT DISTINCT media_type, year FROM batch)
SELECT media_type, year, id, fetch_id FROM batch
UNION ALL
SELECT e.media_type, e.year, e.id, e.fetch_id FROM existing e
WHERE NOT EXISTS (SELECT 1 FROM touched t WHERE t.media_type = e.media_type AND t.year = e.year)
   OR NOT EXISTS (SELECT 1 FROM batch b WHERE b.media_type = e.media_type AND b.id = e.id)
"""


def _offer_state_sql(name: str, where: str) -> str:
    return f"""{name} AS (
    WITH latest_o AS (
        SELECT fetch_id, media_type, id, fetched_at, body FROM offer_docs
        WHERE status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AND {where}
        QUALIFY row_number() OVER (PARTITION BY media_type, id ORDER BY fetched_at DESC, fetch_id DESC) = 1
    ), items AS (
        SELECT l.media_type, l.id, l.fetched_at, 'flatrate' AS provider_type, CAST(e.key AS INTEGER) AS pos, e.value AS item
        FROM latest_o l, json_each(l.body, '$.results.BR.flatrate') e
        UNION ALL SELECT l.media_type, l.id, l.fetched_at, 'rent', CAST(e.key AS INTEGER), e.value FROM latest_o l, json_each(l.body, '$.results.BR.rent') e
        UNION ALL SELECT l.media_type, l.id, l.fetched_at, 'buy', CAST(e.key AS INTEGER), e.value FROM latest_o l, json_each(l.body, '$.results.BR.buy') e
    )
    SELECT media_type, id, provider_type, CAST(item->>'provider_id' AS INTEGER) AS provider_id, item->>'provider_name' AS provider_name,
           CAST(fetched_at AS DATE) AS updated_date
    FROM items WHERE length(item->>'provider_name') > 0
    QUALIFY row_number() OVER (PARTITION BY media_type, id, provider_type, CAST(item->>'provider_id' AS INTEGER) ORDER BY pos) = 1
)"""


REPLACE_OFFERS_SQL = (
    "WITH "
    + _offer_state_sql("existing", "fetched_at < TIMESTAMP '2026-10-01 00:00:00'")
    + ", "
    + _offer_state_sql("fresh", "fetched_at >= TIMESTAMP '2026-10-01 00:00:00'")
    + """, refetched AS (
    SELECT DISTINCT media_type, id FROM offer_docs
    WHERE status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
      AND fetched_at >= TIMESTAMP '2026-10-01 00:00:00'
)
SELECT * FROM fresh
UNION ALL
SELECT e.* FROM existing e WHERE NOT EXISTS (SELECT 1 FROM refetched r WHERE r.media_type = e.media_type AND r.id = e.id)
"""
)

# DuckDB SQL over the landed tables that states the pending units for the default job and range.
RESUME_BACKFILL_SQL = """
WITH units AS (
    SELECT y, k, m || ':' || CAST(y AS VARCHAR) AS unit
    FROM range(2000, 2027) r(y), (VALUES (0, 'movie'), (1, 'tv')) t(k, m)
), done AS (
    SELECT DISTINCT unnest(completed) AS unit FROM backfill_marks
    WHERE job = 'details' AND start_year = 2000 AND end_year = 2026
)
SELECT unit, CAST(row_number() OVER (ORDER BY y DESC, k) AS INTEGER) AS position
FROM units WHERE unit NOT IN (SELECT unit FROM done)
"""


def repair_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every good discover record by ``(media_type, year)`` and repair duplicate ids in place.

    Per partition and id the most popular record stays (NULL loses), then the lowest page and
    position. Only partitions that held a duplicate are rewritten; a second run finds none.
    """
    lake = Lake(spark, tables_dir)
    path = lake_dir(spark, tables_dir, "discover_landed")
    records = lake.discover_records.select(*[f.name for f in RECORD_SCHEMA.fields])
    sinks.overwrite_partitions(records, path, ["media_type", "year"])
    order = [F.col("popularity").desc_nulls_last(), F.col("page_uid").asc(), F.col("pos").asc()]
    out = M.repair_duplicates(spark, path, ["media_type", "year"], ["id"], order, RECORD_SCHEMA)
    return out.select("media_type", "year", "id", "popularity", "page_uid", "dirty")


def _dated_details(lake: Lake) -> DataFrame:
    return lake.detail_log.where(F.col("good") & (F.length("date_text") > 0)).withColumn("year", F.substring("date_text", 1, 4))


def _latest_rows(df: DataFrame) -> DataFrame:
    best = keep_best(df, ["media_type", "id"], [F.col("fetched_at").desc(), F.col("fetch_id").desc()])
    return best.select(*[f.name for f in DETAIL_ROW_SCHEMA.fields])


def upsert_details(spark: SparkSession, tables_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    """Store the detail table as of ``cutoff`` and apply the later fetches as one upsert batch.

    Batch rows replace stored rows of the same title within the release-year partitions the batch
    touches; other partitions are not rewritten, so a title whose year changed can stay in its old
    partition. Running the same batch again changes nothing.
    """
    lake = Lake(spark, tables_dir)
    cut = F.lit(cutoff).cast("timestamp_ntz")
    dated = _dated_details(lake)
    path = lake_dir(spark, tables_dir, "details")
    existing = _latest_rows(dated.where(F.col("fetched_at") < cut))
    existing.write.mode("overwrite").partitionBy("media_type", "year").parquet(path)
    batch = _latest_rows(dated.where(F.col("fetched_at") >= cut))
    M.upsert(spark, path, batch, ["media_type", "id"], ["media_type", "year"], DETAIL_ROW_SCHEMA)
    stored = spark.read.schema(DETAIL_ROW_SCHEMA).parquet(path)
    return stored.select("media_type", "year", "id", "fetch_id")


def _offer_rows(fetches: DataFrame, region: str) -> DataFrame:
    rows = document_offers(with_offer_document(fetches), region)
    return rows.withColumn("month", F.date_format("updated_date", "yyyy-MM")).select(*[f.name for f in OFFER_ROW_SCHEMA.fields])


def replace_offers(spark: SparkSession, tables_dir: str, cutoff: str = CUTOFF, region: str = "BR") -> DataFrame:
    """Store each title's offers as of ``cutoff``, then replace the offers of every title refetched
    successfully since, even with an empty set. Titles whose later fetches all failed keep theirs.

    The table is partitioned by media type and offer month; only partitions holding affected titles
    are rewritten and partitions left empty are removed.
    """
    lake = Lake(spark, tables_dir)
    cut = F.lit(cutoff).cast("timestamp_ntz")
    good = good_offer_fetches(lake.offer_docs)
    path = lake_dir(spark, tables_dir, "watch_providers")
    existing = _offer_rows(latest_fetch(good.where(F.col("fetched_at") < cut)), region)
    existing.write.mode("overwrite").partitionBy("media_type", "month").parquet(path)
    later = latest_fetch(good.where(F.col("fetched_at") >= cut))
    refreshed = later.select("media_type", "id").distinct()
    M.replace_groups(spark, path, _offer_rows(later, region), refreshed, ["media_type", "id"], ["media_type", "month"], OFFER_ROW_SCHEMA)
    stored = spark.read.schema(OFFER_ROW_SCHEMA).parquet(path)
    return stored.select("media_type", "id", "provider_type", "provider_id", "provider_name", "updated_date")


def migrate_stored_column(spark: SparkSession, path: str, old: str, new: str, by: list[str]) -> DataFrame:
    """Rename ``old`` to ``new`` in the stored table at ``path`` (see ``incremental.migrate_column``)."""
    return M.migrate_column(spark, path, old, new, by)


def pending_units(marks: DataFrame, job: str, start_year: int, end_year: int, media_types=("movie", "tv")) -> DataFrame:
    """Backfill units still to run for ``job``, in run order (year descending, movie before tv).

    The job's checkpoint counts only when it covers the same year range; repeated entries count once.
    """
    spark = marks.sparkSession
    years = spark.range(start_year, end_year + 1).select(F.col("id").cast("int").alias("year"))
    kinds = F.array(*[F.struct(F.lit(i).alias("kind_pos"), F.lit(m).alias("media_type")) for i, m in enumerate(media_types)])
    units = years.select("year", F.explode(kinds).alias("k")).select(
        "year", "k.kind_pos", F.concat(F.col("k.media_type"), F.lit(":"), F.col("year").cast("string")).alias("unit")
    )
    honoured = marks.where((F.col("job") == job) & (F.col("start_year") == start_year) & (F.col("end_year") == end_year))
    done = honoured.select(F.explode("completed").alias("unit")).distinct()
    todo = units.join(done, "unit", "left_anti")
    order = Window.orderBy(F.col("year").desc(), F.col("kind_pos").asc())
    return todo.select("unit", F.row_number().over(order).cast("int").alias("position"))


def resume_backfill(spark: SparkSession, tables_dir: str, job: str = "details", start_year: int = 2000, end_year: int = 2026) -> DataFrame:
    """Units of ``job`` still to run between ``start_year`` and ``end_year``."""
    marks = Lake(spark, tables_dir).table("backfill_marks")
    return pending_units(marks, job, start_year, end_year)


LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("job", T.StringType()),
        T.StructField("start_year", T.IntegerType()),
        T.StructField("end_year", T.IntegerType()),
        T.StructField("completed", T.ArrayType(T.StringType())),
        T.StructField("updated_at", T.StringType()),
    ]
)


def _write_ledger(spark: SparkSession, path: str, rows: list[tuple]) -> None:
    spark.createDataFrame(rows, LEDGER_SCHEMA).coalesce(1).write.mode("overwrite").parquet(path)


def run_backfill(spark: SparkSession, ledger_path: str, job: str, start_year: int, end_year: int, transform, together: int = 1) -> dict[str, list[str]]:
    """Run the pending units of ``job`` in order, recording progress in a ledger table.

    ``transform(*units)`` does the work of up to ``together`` units (for example rewriting their year partitions). It
    returns the units it finished, or None for all, and raises on failure; units that fail together are then tried one
    by one. A unit is marked complete only after it returned; failed units stay pending for the
    next run. When no unit failed the job's checkpoint is reset. The ledger holds one row per job
    and is the only data that passes through the driver.
    """
    ledger = sinks.read_or_empty(spark, ledger_path, LEDGER_SCHEMA)
    rows = [tuple(r) for r in ledger.collect()]
    others = [r for r in rows if r[0] != job]
    mine = next((r for r in rows if r[0] == job and r[1] == start_year and r[2] == end_year), None)
    completed = list(dict.fromkeys(mine[3])) if mine else []
    pending = [r.unit for r in pending_units(ledger, job, start_year, end_year).orderBy("position").collect()]
    waiting = [pending[i : i + together] for i in range(0, len(pending), together)]
    done, failed = [], []
    while waiting:
        units = waiting.pop(0)
        try:
            finished = transform(*units)
        except Exception:
            if len(units) > 1:
                waiting[:0] = [[u] for u in units]
            else:
                failed += units
            continue
        finished = units if finished is None else [u for u in units if u in set(finished)]
        failed += [u for u in units if u not in finished]
        done += finished
        completed += finished
        _write_ledger(spark, ledger_path, others + [(job, start_year, end_year, completed, datetime.now().isoformat(timespec="seconds"))])
    if not failed:
        _write_ledger(spark, ledger_path, others)
    return {"done": done, "failed": failed}
