"""Detail-document operators: flatten documents, reconstruct past states, find fresh and stale titles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.functions import nested as N


def parse_details(details: DataFrame, region: str = "BR", lang: str = "pt", keep: Sequence[str] = ()) -> DataFrame:
    """One flat detail row per good fetch: joined name lists, certification, trailer, related titles.

    Empty taglines and zero runtime, budget or revenue become NULL. ``year`` is the release year
    (first four characters of the release or first-air date); rows without one are dropped.
    ``processed_date`` is the fetch date. ``keep`` names further columns of ``details`` to pass on.
    """
    native = N.native_sql("doc.translations.translations", lang, region)
    rec = N.related_sql("doc.recommendations.results", "media_type")
    sim = N.related_sql("doc.similar.results", "media_type")
    crew = "doc.credits.crew"

    def ids_text(items: str) -> str:
        return f"CASE WHEN size({items}) > 0 THEN array_join(transform({items}, e -> CAST(e.id AS STRING)), ', ') END"

    def titles_text(items: str) -> str:
        named = f"filter(transform({items}, e -> e.title), t -> length(trim(t)) > 0)"
        return f"CASE WHEN size({named}) > 0 THEN array_join({named}, ', ') END"

    exprs = {
        "runtime": "CASE WHEN doc.runtime > 0 THEN doc.runtime END",
        "number_of_seasons": "doc.number_of_seasons",
        "number_of_episodes": "doc.number_of_episodes",
        "episode_run_time": "doc.episode_run_time",
        "overview_en": "doc.overview",
        "overview_pt": N.stripped_sql(f"{native}.data.overview"),
        "poster_path_en": "doc.poster_path",
        "backdrop_path_en": "doc.backdrop_path",
        "tagline": "nullif(doc.tagline, '')",
        "tagline_pt": N.stripped_sql(f"{native}.data.tagline"),
        "status": "doc.status",
        "collection_id": "doc.belongs_to_collection.id",
        "collection_name": N.stripped_sql("doc.belongs_to_collection.name"),
        "budget": "CASE WHEN doc.budget > 0 THEN doc.budget END",
        "revenue": "CASE WHEN doc.revenue > 0 THEN doc.revenue END",
        "production_companies": N.join_names_sql("doc.production_companies"),
        "spoken_languages_iso": N.names_sql("doc.spoken_languages", "iso_639_1"),
        "created_by": N.join_names_sql("doc.created_by"),
        "networks": N.join_names_sql("doc.networks"),
        "in_production": "doc.in_production",
        "last_air_date": "doc.last_air_date",
        "tv_type": "doc.`type`",
        "director": f"array_join({N.crew_sql(crew, ['Director'])}, ', ')",
        "music_composer": f"array_join({N.crew_sql(crew, ['Original Music Composer'])}, ', ')",
        "cinematographer": f"array_join({N.crew_sql(crew, ['Director of Photography'])}, ', ')",
        "editor": f"array_join({N.crew_sql(crew, ['Editor'])}, ', ')",
        "imdb_id": "doc.external_ids.imdb_id",
        "origin_country": "doc.origin_country",
        "production_countries": N.join_names_sql("doc.production_countries"),
        "production_countries_iso": N.names_sql("doc.production_countries", "iso_3166_1"),
        "recommended_titles": titles_text(rec),
        "recommended_ids": ids_text(rec),
        "similar_titles": titles_text(sim),
        "similar_ids": ids_text(sim),
        "recommended": rec,
        "similar": sim,
        "next_episode_air_date": "doc.next_episode_to_air.air_date",
        "next_episode_number": "doc.next_episode_to_air.episode_number",
        "next_episode_season_number": "doc.next_episode_to_air.season_number",
        "next_episode_name": "doc.next_episode_to_air.name",
        "year": "CASE WHEN length(date_text) > 0 THEN substring(date_text, 1, 4) END",
    }
    cols = [F.col("fetch_id"), F.col("media_type"), F.col("id"), F.col("processed_date"), *map(F.col, keep)]
    cols += [F.expr(v).alias(k) for k, v in exprs.items()]
    cols += [
        N.spoken_names("doc.spoken_languages").alias("spoken_languages"),
        N.top_cast("doc.credits.cast").alias("actor_names"),
        N.distinct_names(crew, ["Screenplay", "Writer"]).alias("screenplay"),
        N.distinct_names(crew, ["Producer", "Executive Producer"], 3).alias("producer"),
        N.keywords("doc").alias("keywords"),
        N.certification("doc", "media_type", region).alias("certification"),
        N.trailer_url("doc.videos.results").alias("trailer_url"),
        N.alternative_titles("doc", "media_type").alias("alternative_titles"),
    ]
    cols += [v.alias(k) for k, v in N.season_lists("doc.seasons").items()]
    return details.select(*cols).where(F.col("year").isNotNull())


def details_as_of(fetches: DataFrame, as_of) -> DataFrame:
    """Per title: the latest good fetch strictly before ``as_of`` and how many fetches preceded it.

    One grouped aggregation; partial aggregation collapses a heavily refetched title map-side.
    """
    before = fetches.where(F.col("fetched_at") < F.lit(as_of).cast("timestamp_ntz"))
    agg = before.groupBy("media_type", "id").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.max(F.when(F.col("good"), F.struct("fetched_at", "fetch_id"))).alias("best"),
    )
    return agg.where(F.col("best").isNotNull()).select(
        "media_type", "id", F.col("best.fetch_id").alias("fetch_id"), F.col("best.fetched_at").alias("fetched_at"), "fetches"
    )


def month_start(as_of) -> Column:
    return F.trunc(F.lit(as_of).cast("date"), "month")


def processed_since_month_start(details: DataFrame, as_of) -> DataFrame:
    """Titles with a good detail fetch dated from the first of ``as_of``'s month through ``as_of``."""
    day = F.to_date("fetched_at")
    window = details.where((day >= month_start(as_of)) & (day <= F.lit(as_of).cast("date")))
    return window.groupBy("media_type", "id").agg(F.max(day).alias("last_processed"))


def upcoming(latest: DataFrame, as_of) -> DataFrame:
    """Titles whose release (movie) or next episode (TV) falls strictly after ``as_of``."""
    text = F.when(F.col("media_type") == "tv", F.col("doc.next_episode_to_air.air_date")).otherwise(F.col("doc.release_date"))
    full = F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(text, "yyyy-MM-dd"))
    rows = latest.select("media_type", "id", full.alias("upcoming_date"))
    ref = F.lit(as_of).cast("date")
    return rows.where(F.col("upcoming_date") > ref).select(
        "media_type", "id", "upcoming_date", F.datediff("upcoming_date", ref).cast("int").alias("days_ahead")
    )


def credits(latest: DataFrame) -> DataFrame:
    """Every cast (role ``Cast``) and crew (role = job) credit of each document, names non-empty."""
    both = F.expr(
        "concat("
        "transform(coalesce(doc.credits.cast, array()), e -> named_struct('person', e.name, 'role', 'Cast', 'billing', e.`order`)), "
        "transform(coalesce(doc.credits.crew, array()), e -> named_struct('person', e.name, 'role', e.job, 'billing', CAST(NULL AS INT))))"
    )
    rows = latest.select("media_type", "id", F.explode(both).alias("c")).select("media_type", "id", "c.*")
    return rows.where((F.length("person") > 0) & (F.length("role") > 0))


def filmography(latest: DataFrame) -> DataFrame:
    """One row per (person, title, role); billing is the smallest cast order (NULL for crew)."""
    return credits(latest).groupBy("person", "media_type", "id", "role").agg(F.min("billing").cast("int").alias("billing"))


def collaborator_pairs(latest: DataFrame, min_titles: int = 2) -> DataFrame:
    """Director and actor pairs credited on at least ``min_titles`` distinct titles together.

    Pairs are formed inside each document (its directors times its cast), then counted with one
    partially aggregated shuffle on the pair.
    """
    directors = "array_distinct(coalesce(" + N.crew_sql("doc.credits.crew", ["Director"]) + ", array()))"
    actors = "array_distinct(coalesce(" + N.names_sql("doc.credits.cast") + ", array()))"
    pairs = F.expr(f"flatten(transform({directors}, a -> transform({actors}, b -> named_struct('director', a, 'actor', b))))")
    rows = latest.select(F.explode(pairs).alias("p")).select("p.*").where(F.col("director") != F.col("actor"))
    counted = rows.groupBy("director", "actor").agg(F.count(F.lit(1)).alias("titles"))
    return counted.where(F.col("titles") >= min_titles)


def _non_blank(c: Column) -> Column:
    return F.when(F.length(F.trim(c)) > 0, c)


def related_titles(latest: DataFrame, titles: DataFrame, n: int = 10) -> DataFrame:
    """First ``n`` recommended and similar items of each document resolved to display titles.

    The catalog's own title wins when non-blank; else the item's own title; blank gives NULL.
    """
    kinds = F.expr(
        f"array(named_struct('kind', 'recommended', 'items', {N.related_sql('doc.recommendations.results', 'media_type', n)}), "
        f"named_struct('kind', 'similar', 'items', {N.related_sql('doc.similar.results', 'media_type', n)}))"
    )
    per_kind = latest.select("media_type", "id", F.explode(kinds).alias("k"))
    items = per_kind.select("media_type", "id", F.col("k.kind").alias("kind"), F.posexplode("k.items").alias("p", "item"))
    rows = items.select(
        "media_type",
        "id",
        "kind",
        (F.col("p") + 1).cast("int").alias("position"),
        F.col("item.id").alias("related_id"),
        F.col("item.title").alias("item_title"),
    )
    own = titles.select("media_type", F.col("id").alias("related_id"), F.col("title").alias("catalog_title"))
    joined = rows.join(own, ["media_type", "related_id"], "left")
    return joined.select(
        "media_type", "id", "kind", "position", "related_id", F.coalesce(_non_blank(F.col("catalog_title")), _non_blank(F.col("item_title"))).alias("related_title")
    )
