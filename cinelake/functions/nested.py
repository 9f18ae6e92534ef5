"""Extractors over nested detail-document fields.

Each helper takes the SQL path of its input (for example ``"doc.credits.crew"``) and returns one
Column built from a single SQL expression, so a wide projection over documents costs one round trip
to the JVM per column. List extractors keep document order and give NULL (not ``""``) when nothing
is left.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def sql_text(value: str) -> str:
    """A SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_list(values: Sequence[str]) -> str:
    return ", ".join(sql_text(v) for v in values)


def _nonempty_array(expr: str) -> str:
    return f"(CASE WHEN size({expr}) > 0 THEN {expr} END)"


def names_sql(items: str, field: str = "name", where: str | None = None) -> str:
    """SQL: non-empty ``field`` values of an array of structs, in order (array or NULL)."""
    arr = f"coalesce({items}, array())"
    if where:
        arr = f"filter({arr}, e -> {where})"
    vals = f"filter(transform({arr}, e -> e.{field}), v -> length(v) > 0)"
    return _nonempty_array(vals)


def join_names_sql(items: str, field: str = "name", where: str | None = None) -> str:
    return f"array_join({names_sql(items, field, where)}, ', ')"


def join_names(items: str, field: str = "name", where: str | None = None) -> Column:
    """Non-empty names in order, duplicates kept, joined with ``", "``; NULL when none."""
    return F.expr(join_names_sql(items, field, where))


def crew_sql(crew: str, jobs: Sequence[str]) -> str:
    return names_sql(crew, "name", f"e.job IN ({sql_list(jobs)})")


def crew_with_job(crew: str, jobs: Sequence[str]) -> Column:
    """Crew names whose job is exactly one of ``jobs``, joined; NULL when none."""
    return F.expr(f"array_join({crew_sql(crew, jobs)}, ', ')")


def distinct_names(crew: str, jobs: Sequence[str], n: int | None = None) -> Column:
    """First-seen distinct crew names for ``jobs`` (optionally the first ``n``), joined."""
    arr = f"array_distinct(coalesce({crew_sql(crew, jobs)}, array()))"
    if n is not None:
        arr = f"slice({arr}, 1, {n})"
    return F.expr(f"array_join({_nonempty_array(arr)}, ', ')")


def top_cast(cast: str, n: int = 5) -> Column:
    """Names of the first ``n`` billed cast members (missing order sorts as 999, stable), joined."""
    indexed = f"transform(coalesce({cast}, array()), (e, i) -> named_struct('o', coalesce(e.`order`, 999), 'i', i, 'name', e.name))"
    named = f"filter(array_sort({indexed}), e -> length(e.name) > 0)"
    return F.expr(f"array_join({_nonempty_array(f'transform(slice({named}, 1, {n}), e -> e.name)')}, ', ')")


def certification(doc: str, media_type: str, region: str = "BR") -> Column:
    """Movie: first non-empty certification over the region's release entries. TV: the region's first
    content rating, empty as NULL."""
    r = sql_text(region)
    movie_certs = (
        f"filter(flatten(transform(filter(coalesce({doc}.release_dates.results, array()), e -> e.iso_3166_1 = {r}), "
        f"e -> transform(coalesce(e.release_dates, array()), x -> x.certification))), c -> length(c) > 0)"
    )
    tv = f"nullif(get(filter(coalesce({doc}.content_ratings.results, array()), e -> e.iso_3166_1 = {r}), 0).rating, '')"
    return F.expr(f"CASE WHEN {media_type} = 'tv' THEN {tv} ELSE get({movie_certs}, 0) END")


def trailer_url(videos: str, prefix: str = "https://www.youtube.com/watch?v=") -> Column:
    """URL of the first official YouTube trailer, else the first unofficial one."""
    tr = f"filter(coalesce({videos}, array()), v -> v.`type` = 'Trailer' AND v.site = 'YouTube' AND length(v.key) > 0)"
    key = f"coalesce(get(filter({tr}, v -> coalesce(v.official, false)), 0).key, get(filter({tr}, v -> NOT coalesce(v.official, false)), 0).key)"
    return F.expr(f"CASE WHEN {key} IS NOT NULL THEN concat({sql_text(prefix)}, {key}) END")


def spoken_names(items: str) -> Column:
    """Spoken language names (name, else English name), joined; NULL when none."""
    vals = f"filter(transform(coalesce({items}, array()), e -> coalesce(nullif(e.name, ''), nullif(e.english_name, ''))), v -> v IS NOT NULL)"
    return F.expr(f"array_join({_nonempty_array(vals)}, ', ')")


def iso_codes(items: str, field: str) -> Column:
    """Non-empty ISO codes of an array of structs (array or NULL)."""
    return F.expr(names_sql(items, field))


def related_sql(results: str, media_type: str, n: int = 10) -> str:
    """SQL: first ``n`` related items (sliced before dropping those without id) as ``struct(id, title)``;
    id 0 is kept; the title is the movie ``title`` or the TV ``name``."""
    kept = f"filter(slice(coalesce({results}, array()), 1, {n}), e -> e.id IS NOT NULL)"
    return f"transform({kept}, e -> named_struct('id', e.id, 'title', CASE WHEN {media_type} = 'tv' THEN e.name ELSE e.title END))"


def related_items(results: str, media_type: str, n: int = 10) -> Column:
    return F.expr(related_sql(results, media_type, n))


def native_sql(translations: str, lang: str = "pt", region: str = "BR") -> str:
    return f"get(filter(coalesce({translations}, array()), t -> t.iso_639_1 = {sql_text(lang)} AND t.iso_3166_1 = {sql_text(region)}), 0)"


def native_translation(translations: str, lang: str = "pt", region: str = "BR") -> Column:
    """The first translation entry of ``lang``-``region`` (exact case), or NULL."""
    return F.expr(native_sql(translations, lang, region))


def strip_sql(expr: str) -> str:
    """SQL: leading and trailing white space of any kind removed."""
    return f"regexp_replace({expr}, '(?U)^\\\\s+|\\\\s+$', '')"


def stripped_sql(expr: str) -> str:
    s = strip_sql(expr)
    return f"(CASE WHEN length({s}) > 0 THEN {s} END)"


def stripped_or_null(expr: str) -> Column:
    """Leading and trailing white space removed; empty results are NULL."""
    return F.expr(stripped_sql(expr))


def season_lists(seasons: str) -> dict[str, Column]:
    """Four aligned ``", "``-joined lists of season numbers, air dates, episode counts and names.

    A missing value is an empty slot; season 0 is kept; no seasons give NULL lists.
    """
    arr = f"coalesce({seasons}, array())"

    def joined(field: str) -> Column:
        return F.expr(f"CASE WHEN size({arr}) > 0 THEN array_join(transform({arr}, s -> coalesce(CAST(s.{field} AS STRING), '')), ', ') END")

    return {
        "season_numbers": joined("season_number"),
        "season_air_dates": joined("air_date"),
        "season_episode_counts": joined("episode_count"),
        "season_names": joined("name"),
    }


def keywords(doc: str) -> Column:
    """Keyword names: ``keywords.keywords``, else ``keywords.results`` when that is empty."""
    src = f"CASE WHEN size(coalesce({doc}.keywords.keywords, array())) > 0 THEN {doc}.keywords.keywords ELSE {doc}.keywords.results END"
    return F.expr(join_names_sql(f"({src})"))


def alternative_titles(doc: str, media_type: str) -> Column:
    """Alternative titles: ``titles`` for movies, ``results`` for TV."""
    src = f"CASE WHEN {media_type} = 'tv' THEN {doc}.alternative_titles.results ELSE {doc}.alternative_titles.titles END"
    return F.expr(join_names_sql(f"({src})", "title"))
