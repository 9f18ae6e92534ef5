"""Readers for the landed tables: page envelopes, detail documents and offer documents.

Every body is parsed once with an explicit schema. A body "parses as a JSON object" when it is a
complete JSON object: truncated text, arrays, scalars and NULL bodies do not. Spark's JSON reader
reports those through the corrupt-record column, so validity costs no second parse.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinelake import schemas

CORRUPT = "_corrupt_record"
# Passing explicit options keeps one parse per document: without options Spark may split a wide
# projection of parsed fields into one single-field parse of the body per field.
_WHOLE_DOCUMENT = {"mode": "PERMISSIVE"}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A landed table ``<tables_dir>/<name>.parquet``, read with its declared schema when it has one."""
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    ddl = schemas.LANDED_TABLES.get(name)
    return spark.read.schema(ddl).parquet(path) if ddl else spark.read.parquet(path)


def _with_corrupt(schema) -> str | T.StructType:
    if isinstance(schema, T.StructType):
        return T.StructType(list(schema.fields) + [T.StructField(CORRUPT, T.StringType())])
    return schema[: -1] + f", {CORRUPT}: string>"


def _one_value(body: Column) -> Column:
    """True when ``body`` is a single JSON value with nothing after it."""
    return F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1


def parse_object(body: Column, schema) -> Column:
    """Parse ``body`` as a JSON object of ``schema``; NULL unless the body is one complete JSON object."""
    parsed = F.from_json(body, _with_corrupt(schema), {"columnNameOfCorruptRecord": CORRUPT, "mode": "PERMISSIVE"})
    return F.when(parsed.isNotNull() & parsed[CORRUPT].isNull() & _one_value(body), parsed)


def is_json_object(body: Column) -> Column:
    """True when ``body`` is a complete JSON object (any fields); never NULL."""
    return F.coalesce(F.json_object_keys(body).isNotNull() & _one_value(body), F.lit(False))


def _once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """``df`` with ``value`` as a column that is computed once a row, also where later steps filter by it.

    Spark copies a plain column into every filter and projection that uses it, so that a document is parsed again for each.
    """
    return df.select("*", F.explode_outer(F.array(value)).alias(name))


# ---------------------------------------------------------------------------------------------------
# Pages


def parsed_pages(pages: DataFrame, feed: str) -> DataFrame:
    """Rows of one ``feed`` with the parsed envelope ``env`` and a never-NULL ``good`` flag.

    A page is good when its status is 200 and its body is a JSON object holding a ``results`` array.
    """
    env = parse_object(F.col("body"), schemas.PAGE_ENVELOPE)
    return _once(pages.where(F.col("feed") == feed), "env", env).withColumn(
        "good", F.coalesce((F.col("status") == 200) & F.col("env").isNotNull() & F.col("env.results").isNotNull(), F.lit(False))
    )


def quarantined_pages(pages: DataFrame, feed: str) -> DataFrame:
    """Pages of ``feed`` that are not good, with the reason, for the quarantine list."""
    return (
        parsed_pages(pages, feed)
        .where(~F.col("good"))
        .select(
            "page_uid",
            "source_file",
            "media_type",
            "status",
            "landed_at",
            F.when(F.col("status") != 200, F.lit("status")).otherwise(F.lit("unparsable")).alias("reason"),
        )
    )


def page_records(pages: DataFrame, feed: str = "discover") -> DataFrame:
    """One row per record of every good page, with its page key and 0-based position in ``results``.

    Each record is parsed by itself: a field of another type is null there and costs neither the record nor its page.
    """
    good = parsed_pages(pages, feed).where("good")
    texts = good.select(
        "page_uid",
        "source_file",
        "media_type",
        "req_year",
        "region",
        "page",
        "landed_at",
        F.col("env.dates").isNotNull().alias("has_dates"),
        F.col("env.dates.minimum").alias("dates_minimum"),
        F.col("env.dates.maximum").alias("dates_maximum"),
        F.posexplode("env.results").alias("pos", "rec"),
    )
    return _once(texts.withColumnRenamed("rec", "_text"), "rec", F.from_json("_text", schemas.TITLE_RECORD, _WHOLE_DOCUMENT)).drop("_text")


def discover_records(pages: DataFrame, keep_null_ids: bool = False) -> DataFrame:
    """Every good discover record with a non-NULL id, typed and stamped with ``year`` = requested year.

    ``keep_null_ids`` keeps records without an id (for completeness checks).

    Movie and TV columns are aligned: ``title``/``original_title``/``release_date`` hold the TV
    ``name``/``original_name``/``first_air_date`` for shows. No dedup happens here.
    """
    recs = page_records(pages, "discover")
    if not keep_null_ids:
        recs = recs.where(F.col("rec.id").isNotNull())
    return recs.select("media_type", F.col("req_year").cast("string").alias("year"), *record_columns(), "page_uid", "landed_at", "pos")


def record_columns() -> list[Column]:
    """The typed columns of a discover record ``rec``, the same for movies and shows."""
    rec = F.col("rec")
    is_tv = F.col("media_type") == "tv"
    return [
        rec["id"].alias("id"),
        F.when(is_tv, rec["name"]).otherwise(rec["title"]).alias("title"),
        F.when(is_tv, rec["original_name"]).otherwise(rec["original_title"]).alias("original_title"),
        F.when(is_tv, rec["first_air_date"]).otherwise(rec["release_date"]).alias("release_date"),
        F.when(is_tv, rec["origin_country"]).alias("origin_country"),
        *[rec[c].alias(c) for c in ("original_language", "overview", "popularity", "vote_average", "vote_count", "genre_ids", "adult", "poster_path", "backdrop_path")],
    ]


# ---------------------------------------------------------------------------------------------------
# Documents


_DETAIL_INDEX = "array<struct<release_date: string, first_air_date: string>>"
_OFFER_INDEX = "array<struct<id: string>>"


def _index(log: DataFrame, index_schema: str) -> DataFrame:
    # In brackets the body is a list, of one object exactly where it is one object with nothing after it.
    found = _once(log, "_found", F.from_json(F.concat(F.lit("["), "body", F.lit("]")), index_schema, _WHOLE_DOCUMENT))
    found = found.withColumn("_probe", F.when(F.size("_found") == 1, F.col("_found")[0])).drop("_found")
    return found.withColumn("good", F.coalesce((F.col("status") == 200) & F.col("_probe").isNotNull(), F.lit(False)))


def detail_index(docs: DataFrame) -> DataFrame:
    """The detail fetch log with a never-NULL ``good`` flag, ``processed_date`` and the release
    ``date_text`` of either media type, from a light parse that only validates the body.

    A fetch is good when its status is 200 and its body is a complete JSON object. The body stays raw
    text so that later steps can choose the fetches they need before parsing them in full.
    """
    idx = _index(docs, _DETAIL_INDEX)
    date_text = F.when(F.col("media_type") == "tv", F.col("_probe.first_air_date")).otherwise(F.col("_probe.release_date"))
    return idx.withColumn("date_text", date_text).withColumn("processed_date", F.to_date("fetched_at")).drop("_probe")


def with_detail_document(fetches: DataFrame) -> DataFrame:
    """Adds the fully parsed detail document ``doc``."""
    return fetches.withColumn("doc", F.from_json(F.col("body"), schemas.DETAIL_DOCUMENT, _WHOLE_DOCUMENT))


def detail_fetches(docs: DataFrame) -> DataFrame:
    """The detail fetch log with a never-NULL ``good`` flag (the body is not parsed in full)."""
    return detail_index(docs)


def good_details(docs: DataFrame) -> DataFrame:
    """Good detail fetches with ``processed_date``, ``date_text`` and the parsed document ``doc``."""
    return with_detail_document(detail_index(docs).where("good"))


def offer_index(offers: DataFrame) -> DataFrame:
    """The offer fetch log with a never-NULL ``good`` flag; the body stays raw text."""
    return _index(offers, _OFFER_INDEX).drop("_probe")


def with_offer_document(fetches: DataFrame) -> DataFrame:
    """Adds the fully parsed offer document ``doc``."""
    return fetches.withColumn("doc", F.from_json(F.col("body"), schemas.OFFER_DOCUMENT, _WHOLE_DOCUMENT))


def offer_fetches(offers: DataFrame) -> DataFrame:
    """The offer fetch log with a never-NULL ``good`` flag and the parsed document ``doc``."""
    return with_offer_document(offer_index(offers))


# ---------------------------------------------------------------------------------------------------
# Raw landing folders


def read_json_pages(spark: SparkSession, path: str, record_schema, year: str | None = None) -> DataFrame:
    """A folder of landed JSON pages (one per file) as one row per record.

    A page is an array of records, or an envelope with ``page`` and ``results``; other files give no rows. Each record
    is parsed by itself into its fields and the struct ``rec``. Each row keeps its ``source_file``, ``page`` (null for
    plain arrays) and 0-based ``position``, the partition columns of the folder and, when given, the requested ``year``.
    """
    files = spark.read.option("wholetext", True).text(path)
    parts = [c for c in files.columns if c != "value"]
    envelope = F.from_json("value", "struct<page: int, results: array<string>>", _WHOLE_DOCUMENT)
    texts = files.select(
        F.col("_metadata.file_path").alias("source_file"), *parts, envelope["page"].alias("page"),
        F.posexplode(F.coalesce(F.from_json("value", "array<string>", _WHOLE_DOCUMENT), envelope["results"])).alias("position", "rec"),
    )
    rows = texts.withColumn("rec", F.from_json("rec", record_schema, _WHOLE_DOCUMENT)).where("rec is not null")
    rows = rows.select("source_file", *parts, "page", "position", "rec", "rec.*")
    return rows.withColumn("year", F.lit(year).cast("string")) if year is not None else rows


def read_json_dimension(spark: SparkSession, path: str, schema) -> DataFrame:
    """One landed JSON array (a genre, language, country or provider list) as typed rows."""
    return spark.read.schema(schema).option("multiLine", True).json(path)


CHANGE_FILE = "content_type string, start_date string, end_date string, ids array<bigint>"


def read_change_feed(spark: SparkSession, path: str) -> DataFrame:
    """Weekly change files to one row per changed id with the file's window."""
    files = spark.read.schema(CHANGE_FILE).json(path)
    return files.select(
        F.col("content_type").alias("media_type"), "start_date", "end_date", F.explode("ids").alias("id")
    ).where(F.col("id").isNotNull())


def current_pages(pages: DataFrame, feed: str, max_pages: int | None = None) -> DataFrame:
    """Good pages within the current listing: up to the ``total_pages`` that its latest landed page names.

    A listing is a feed's media type, requested year and region. Later pages, left from a longer earlier run, are left
    out. ``max_pages`` is for services that serve no more pages than that.
    """
    good = parsed_pages(pages, feed).where("good")
    listing = Window.partitionBy("media_type", "req_year", "region")
    total = F.max_by(F.col("env.total_pages"), F.struct("landed_at", "page_uid")).over(listing)
    current = good.withColumn("_total", total).where(F.col("_total").isNull() | (F.col("page") <= F.col("_total"))).drop("_total")
    return current if max_pages is None else current.where(F.col("page") <= max_pages)
