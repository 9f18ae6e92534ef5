"""Display rows of the serving table and seeded sampling of search pools."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelake.functions import display as D
from cinelake.functions.nested import sql_text

MAX_BADGES = 6


def _text(col: str) -> F.Column:
    """Empty text as NULL."""
    return F.expr(f"nullif({col}, '')")


def format_records(
    serving: DataFrame, as_of: str, genre_terms: str | None = None, provider_terms: str | None = None, keep: tuple[str, ...] = ()
) -> DataFrame:
    """One display row per serving row: 39 formatted fields plus merged providers and availability.

    Empty text becomes NULL, a NULL overview becomes ``""``, the theater end date shows only while
    in theaters, and zero season or episode numbers count as missing. ``genre_terms`` and
    ``provider_terms`` name array columns of searched terms; matching genres and providers move first.
    """
    g_terms = genre_terms or "CAST(array() AS ARRAY<STRING>)"
    p_terms = provider_terms or "CAST(array() AS ARRAY<STRING>)"
    upcoming = f"CASE WHEN {D.is_upcoming_sql('air_date', as_of)} THEN {D.adaptive_date_sql('air_date', as_of)} END"
    merged = D.merged_providers_sql()
    prioritized_names = D.prioritize_sql(f"transform({merged}, p -> p.name)", p_terms, MAX_BADGES)
    labels = "CASE " + " ".join(f"WHEN media_type = {sql_text(k)} THEN {sql_text(v)}" for k, v in D.MEDIA_TYPE_LABELS.items()) + " ELSE media_type END"
    cols = [
        *[F.col(k) for k in keep],
        F.col("media_type"),
        F.col("id"),
        F.coalesce(F.col("title"), F.lit("")).alias("title"),
        F.expr(labels).alias("type"),
        F.expr("try_cast(nullif(year, '') AS INT)").alias("year"),
        F.expr(D.split_list_sql("genre_names")).alias("genres"),
        F.expr(D.prioritize_sql(D.split_list_sql("genre_names"), g_terms, MAX_BADGES)).alias("visible_genres"),
        F.coalesce(F.col("overview"), F.lit("")).alias("overview"),
        F.col("vote_average").alias("rating"),
        _text("poster_url").alias("poster_url"),
        _text("backdrop_url").alias("backdrop_url"),
        D.duration_label().alias("duration"),
        F.expr(D.month_label_sql("air_date")).alias("release_date"),
        F.expr(upcoming).alias("upcoming_date"),
        _text("streaming_providers").alias("streaming_providers"),
        _text("streaming_provider_logos").alias("streaming_provider_logos"),
        F.coalesce(F.col("in_theaters"), F.lit(False)).alias("in_theaters"),
        F.expr(f"CASE WHEN coalesce(in_theaters, false) THEN {D.adaptive_date_sql('theater_end_date', as_of)} END").alias("theater_end_date"),
        F.expr("CASE WHEN coalesce(next_episode_season_number, 0) != 0 THEN CAST(next_episode_season_number AS INT) END").alias("next_episode_season_number"),
        F.expr("CASE WHEN coalesce(next_episode_number, 0) != 0 THEN CAST(next_episode_number AS INT) END").alias("next_episode_number"),
        F.expr(D.adaptive_date_sql("next_episode_air_date", as_of)).alias("next_episode_date"),
        _text("tagline").alias("tagline"),
        _text("actor_names").alias("cast"),
        _text("director").alias("director"),
        _text("screenplay").alias("writers"),
        _text("music_composer").alias("composer"),
        _text("keywords_pt").alias("keywords"),
        _text("certification").alias("certification"),
        _text("trailer_url").alias("trailer_url"),
        _text("collection_name").alias("collection"),
        _text("production_companies").alias("production_companies"),
        _text("production_countries").alias("production_countries"),
        _text("producer").alias("producer"),
        _text("cinematographer").alias("cinematographer"),
        _text("editor").alias("editor"),
        _text("networks").alias("networks"),
        _text("created_by").alias("creators"),
        _text("rent_buy_providers").alias("rent_buy_providers"),
        _text("rent_buy_provider_logos").alias("rent_buy_provider_logos"),
        _text("recommended_titles").alias("recommended"),
        _text("similar_titles").alias("similar"),
        _text("alternative_titles").alias("alternative_titles"),
        F.expr(merged).alias("providers"),
        F.expr(prioritized_names).alias("visible_providers"),
        F.expr(D.availability_sql(as_of)).alias("availability"),
    ]
    return serving.select(*cols)


def searched_first(cards: DataFrame, genre_terms: str, provider_terms: str) -> DataFrame:
    """Display rows with the genres and providers that were searched for moved first; the terms stand in array columns."""
    return cards.withColumns({
        "visible_genres": F.expr(D.prioritize_sql("genres", genre_terms, MAX_BADGES)),
        "visible_providers": F.expr(D.prioritize_sql("transform(providers, p -> p.name)", provider_terms, MAX_BADGES)),
    })


def sample_pool(pool: DataFrame, limit_col: str, seed: str, key: tuple[str, ...] = ("media_type", "id")) -> DataFrame:
    """Exactly ``limit`` rows of each request's pool without replacement (all when fewer), chosen by a
    seeded hash so that reruns agree, and returned in popularity order with a ``position``."""
    pick = Window.partitionBy("request_id").orderBy(F.md5(F.concat_ws(":", F.lit(seed), F.col("request_id").cast("string"), *[F.col(k).cast("string") for k in key])))
    chosen = pool.withColumn("_p", F.row_number().over(pick)).where(F.col("_p") <= F.col(limit_col)).drop("_p")
    order = Window.partitionBy("request_id").orderBy("rank")
    return chosen.withColumn("position", F.row_number().over(order).cast("int"))
