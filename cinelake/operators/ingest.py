"""Raw-to-typed operators: discover titles, the now-playing snapshot and the lookup dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.functions.language import detected_as
from cinelake.functions.names import canonical_name
from cinelake.operators.dedupe import dedupe_providers, keep_best, keep_first_landed
from cinelake.schemas import DISCOVER_COLUMNS
from cinelake.sources.landed import page_records, parsed_pages


def typed_discover(records: DataFrame, target_language: str = "pt") -> DataFrame:
    """One typed discover row per ``(media_type, year, id)``: the first record that landed.

    ``overview_is_pt`` (never NULL) says whether the overview detects as the target language; blank
    overviews give false. ``page_uid`` and ``pos`` are kept as provenance for later dedups.
    """
    first = keep_first_landed(records)
    return first.select(
        *[c for c in DISCOVER_COLUMNS if c != "overview_is_pt"],
        "origin_country",
        "poster_path",
        "backdrop_path",
        "page_uid",
        "pos",
        detected_as("overview", target_language).alias("overview_is_pt"),
    )


def now_playing_snapshot(pages: DataFrame) -> DataFrame:
    """Movies of the latest now-playing landing day with their theater window.

    The snapshot is every good now-playing page landed on the latest landing date; earlier landings
    contribute nothing. An id on several pages takes its window from the lowest page, then page_uid.
    """
    recs = page_records(pages, "now_playing").where("has_dates")
    good = recs.withColumn("landed_day", F.to_date("landed_at"))
    landed = parsed_pages(pages, "now_playing").where(F.col("good") & F.col("env.dates").isNotNull())
    latest_day = landed.agg(F.max(F.to_date("landed_at")).alias("latest_day"))
    snap = good.join(F.broadcast(latest_day), good["landed_day"] == latest_day["latest_day"], "inner")
    snap = snap.where(F.col("rec.id").isNotNull()).select(
        F.col("rec.id").alias("id"),
        F.col("dates_minimum").alias("theater_start_date"),
        F.col("dates_maximum").alias("theater_end_date"),
        "page",
        "page_uid",
        "pos",
    )
    best = keep_best(snap, ["id"], [F.col("page").asc(), F.col("page_uid").asc(), F.col("pos").asc()])
    return best.select("id", "theater_start_date", "theater_end_date")


def genre_dimension(genres: DataFrame) -> DataFrame:
    """Distinct whole rows of the genre list with a non-NULL id; spellings are kept as given."""
    return genres.where(F.col("id").isNotNull()).select("media_type", "id", "name").distinct()


def language_dimension(languages: DataFrame, target_language: str = "pt") -> DataFrame:
    """Languages with ``name_pt`` seeded from the native name when the code is the target language."""
    native_ok = (F.col("iso_639_1") == target_language) & (F.trim(F.col("name")) != "")
    return languages.select(
        "iso_639_1",
        "english_name",
        "name",
        F.when(native_ok, F.col("name")).cast("string").alias("name_pt"),
        F.lit(0).cast("int").alias("name_translation_attempts"),
    )


def country_dimension(countries: DataFrame) -> DataFrame:
    """Countries as typed rows awaiting localisation (``name_pt`` NULL, no attempts yet)."""
    return countries.select(
        "iso_3166_1",
        "english_name",
        "native_name",
        F.lit(None).cast("string").alias("name_pt"),
        F.lit(0).cast("int").alias("name_translation_attempts"),
    )


def provider_dimension(providers: DataFrame, region: str = "BR") -> DataFrame:
    """One provider row per ``(media_type, provider_id)`` with its regional priority and canonical name."""
    rows = providers.select(
        "media_type",
        "provider_id",
        "provider_name",
        F.try_element_at(F.col("display_priorities"), F.lit(region)).cast("int").alias("display_priority"),
        canonical_name("provider_name").alias("canonical_name"),
        "logo_path",
    )
    return dedupe_providers(rows)


def fetch_by_key(keys: DataFrame, key: str, fetch, parallelism: int, given: tuple[str, ...] = ()) -> DataFrame:
    """One payload per distinct ``key`` from a caller-supplied fetch function.

    ``fetch(key, *given) -> str`` runs inside tasks on Arrow batches; ``parallelism`` tasks bound the number
    of concurrent callers of the upstream service. A key whose fetch raises gets ``error`` instead
    of a payload and does not fail the job. Results should be stored before reuse, since Spark may
    recompute a lost partition.
    """
    import pandas as pd

    columns = [key, *given]

    def batches(it):
        for pdf in it:
            payloads, errors = [], []
            for values in zip(*(pdf[c].tolist() for c in columns), strict=True):
                try:
                    payloads.append(fetch(*values))
                    errors.append(None)
                except Exception as exc:
                    payloads.append(None)
                    errors.append(f"{type(exc).__name__}: {exc}")
            yield pd.DataFrame({key: pdf[key], "payload": payloads, "error": errors})

    schema = f"{key} {dict(keys.dtypes)[key]}, payload string, error string"
    return keys.select(*columns).dropDuplicates([key]).repartition(parallelism).mapInPandas(batches, schema)


def filter_titles(titles: DataFrame, predicate) -> DataFrame:
    """Titles matching a caller's predicate, given as a Spark Column (never as SQL text)."""
    return titles.where(predicate)
