"""Explicit schemas of the landed JSON bodies and of the typed tables.

Bodies are always parsed with these declared types (never inferred), so a field that is missing in a
document reads as NULL and every job sees the same column types whatever the data holds.
"""

from __future__ import annotations

from pyspark.sql import types as T

# One record of a discover or now-playing page; movie and TV fields together, resolved by name.
TITLE_RECORD = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("original_title", T.StringType()),
        T.StructField("release_date", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("original_name", T.StringType()),
        T.StructField("first_air_date", T.StringType()),
        T.StructField("origin_country", T.ArrayType(T.StringType())),
        T.StructField("overview", T.StringType()),
        T.StructField("original_language", T.StringType()),
        T.StructField("adult", T.BooleanType()),
        T.StructField("genre_ids", T.ArrayType(T.IntegerType())),
        T.StructField("popularity", T.DoubleType()),
        T.StructField("poster_path", T.StringType()),
        T.StructField("backdrop_path", T.StringType()),
        T.StructField("vote_average", T.DoubleType()),
        T.StructField("vote_count", T.IntegerType()),
    ]
)

# The page envelope around the records, which stay JSON text: each is parsed by itself.
PAGE_ENVELOPE = T.StructType(
    [
        T.StructField("page", T.IntegerType()),
        T.StructField("total_pages", T.IntegerType()),
        T.StructField("total_results", T.IntegerType()),
        T.StructField(
            "dates",
            T.StructType([T.StructField("minimum", T.StringType()), T.StructField("maximum", T.StringType())]),
        ),
        T.StructField("results", T.ArrayType(T.StringType())),
    ]
)

_NAMED = "array<struct<name: string>>"
_RELATED = "struct<results: array<struct<id: bigint, title: string, name: string>>>"

# A detail document, movie and TV fields together.
DETAIL_DOCUMENT = (
    "struct<"
    "id: bigint, overview: string, tagline: string, status: string, "
    "poster_path: string, backdrop_path: string, popularity: double, vote_average: double, vote_count: int, "
    "original_language: string, "
    "genres: array<struct<id: int, name: string>>, "
    f"production_companies: {_NAMED}, "
    "production_countries: array<struct<iso_3166_1: string, name: string>>, "
    "spoken_languages: array<struct<iso_639_1: string, name: string, english_name: string>>, "
    "credits: struct<cast: array<struct<name: string, `order`: int>>, crew: array<struct<name: string, job: string>>>, "
    f"keywords: struct<keywords: {_NAMED}, results: {_NAMED}>, "
    "videos: struct<results: array<struct<`type`: string, site: string, official: boolean, key: string>>>, "
    "external_ids: struct<imdb_id: string>, "
    f"recommendations: {_RELATED}, similar: {_RELATED}, "
    "alternative_titles: struct<titles: array<struct<title: string>>, results: array<struct<title: string>>>, "
    "translations: struct<translations: array<struct<iso_639_1: string, iso_3166_1: string, "
    "data: struct<overview: string, tagline: string>>>>, "
    "title: string, original_title: string, release_date: string, runtime: int, budget: bigint, revenue: bigint, "
    "origin_country: array<string>, belongs_to_collection: struct<id: int, name: string>, "
    "release_dates: struct<results: array<struct<iso_3166_1: string, release_dates: array<struct<certification: string>>>>>, "
    "name: string, original_name: string, first_air_date: string, last_air_date: string, `type`: string, "
    "in_production: boolean, number_of_seasons: int, number_of_episodes: int, episode_run_time: array<int>, "
    f"created_by: {_NAMED}, networks: {_NAMED}, "
    "content_ratings: struct<results: array<struct<iso_3166_1: string, rating: string>>>, "
    "next_episode_to_air: struct<air_date: string, episode_number: int, season_number: int, name: string>, "
    "seasons: array<struct<season_number: int, air_date: string, episode_count: int, name: string>>"
    ">"
)

PROVIDER_ENTRY = T.StructType(
    [
        T.StructField("provider_id", T.IntegerType()),
        T.StructField("provider_name", T.StringType()),
        T.StructField("logo_path", T.StringType()),
        T.StructField("display_priority", T.IntegerType()),
    ]
)

# Offer kinds that a document lists per region, in the order they are reported.
OFFER_TYPES = ("flatrate", "rent", "buy")

REGION_OFFERS = T.StructType(
    [T.StructField("link", T.StringType())]
    + [T.StructField(kind, T.ArrayType(PROVIDER_ENTRY)) for kind in OFFER_TYPES]
    + [T.StructField("ads", T.ArrayType(PROVIDER_ENTRY))]
)

OFFER_DOCUMENT = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("results", T.MapType(T.StringType(), REGION_OFFERS)),
    ]
)

# A search reply annotation: a list, or an object holding the list under ``titles``.
# Index and id are read as text so that numbers and digit strings both survive.
REPLY_ITEMS = T.ArrayType(
    T.StructType(
        [
            T.StructField("index", T.StringType()),
            T.StructField("id", T.StringType()),
            T.StructField("reason", T.StringType()),
        ]
    )
)
REPLY_OBJECT = T.StructType([T.StructField("titles", REPLY_ITEMS)])

# Typed discover table (one per media type; title/name unified as ``title`` here).
DISCOVER_COLUMNS = (
    "media_type",
    "year",
    "id",
    "title",
    "original_title",
    "release_date",
    "original_language",
    "overview",
    "overview_is_pt",
    "popularity",
    "vote_average",
    "vote_count",
    "genre_ids",
    "adult",
)

# Landed tables as delivered; declaring them skips schema discovery on every read.
LANDED_TABLES: dict[str, str] = {
    "title_pages": "page_uid bigint, source_file string, feed string, media_type string, req_year string, region string, "
    "page int, status int, landed_at timestamp_ntz, body string",
    "title_docs": "fetch_id bigint, media_type string, id bigint, fetched_at timestamp_ntz, status int, body string",
    "offer_docs": "fetch_id bigint, media_type string, id bigint, fetched_at timestamp_ntz, status int, body string",
    "offer_checks": "check_id bigint, media_type string, id bigint, checked_at timestamp_ntz, status int, body string",
    "provider_list": "provider_id int, media_type string, provider_name string, logo_path string, display_priorities map<string,int>",
    "genre_list": "id int, media_type string, name string",
    "language_list": "iso_639_1 string, english_name string, name string",
    "country_list": "iso_3166_1 string, english_name string, native_name string",
    "change_log": "change_uid bigint, media_type string, id bigint, adult boolean, changed_at timestamp_ntz, seen_at timestamp_ntz",
    "search_log": "request_id bigint, user_id bigint, ts timestamp_ntz, action string, prompt string, where_clause string, "
    "limit_n int, reply string",
    "search_calls": "call_id bigint, called_at timestamp_ntz, where_clause string, limit_n int",
    "backfill_marks": "job string, start_year int, end_year int, completed array<string>, updated_at string",
}
