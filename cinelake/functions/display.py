"""Display formatting of serving rows, as Column expressions (all JVM-side).

Dates are text in the serving table; helpers accept only full, valid ``YYYY-M-D`` dates where a day
is needed and give NULL (or false) otherwise. ``as_of`` is the reporting day for relative labels.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cinelake.functions.nested import sql_text

# Abbreviated Portuguese month names, January to December.
MONTHS = ("Jan", "Fev", "Mar", "Abr", "Mai", "Jun", "Jul", "Ago", "Set", "Out", "Nov", "Dez")

# Media type labels.
MEDIA_TYPE_LABELS = {"movie": "Filme", "tv": "Série"}

ADAPTIVE_DAYS = 90


def _months_sql() -> str:
    return "array(" + ", ".join(sql_text(m) for m in MONTHS) + ")"


def duration_label(media_type: str = "media_type") -> Column:
    """``2h 26min (146min)`` or ``45min`` for movies; ``3 temp · 36 ep · ~45 min/ep`` for shows,
    leaving out missing parts; zero counts as missing."""
    movie = (
        "CASE WHEN coalesce(runtime_minutes, 0) = 0 THEN NULL "
        "WHEN div(runtime_minutes, 60) > 0 THEN format_string('%dh %dmin (%dmin)', div(runtime_minutes, 60), runtime_minutes % 60, runtime_minutes) "
        "ELSE format_string('%dmin', runtime_minutes % 60) END"
    )
    parts = (
        "filter(array("
        "CASE WHEN coalesce(number_of_seasons, 0) != 0 THEN format_string('%d temp', number_of_seasons) END, "
        "CASE WHEN coalesce(number_of_episodes, 0) != 0 THEN format_string('%d ep', number_of_episodes) END, "
        "CASE WHEN coalesce(episode_runtime_minutes, 0) != 0 THEN format_string('~%d min/ep', episode_runtime_minutes) END"
        "), p -> p IS NOT NULL)"
    )
    tv = f"CASE WHEN size({parts}) > 0 THEN array_join({parts}, ' · ') END"
    return F.expr(f"CASE WHEN {media_type} = 'movie' THEN {movie} ELSE {tv} END")


def month_label_sql(text: str) -> str:
    """SQL: ``Mai de 1980`` from ``YYYY-MM...`` text; NULL when shorter than 7 or invalid."""
    parts = f"split({text}, '-')"
    y = f"try_cast(get({parts}, 0) AS INT)"
    m = f"try_cast(get({parts}, 1) AS INT)"
    return (
        f"CASE WHEN length({text}) >= 7 AND {y} IS NOT NULL AND {m} BETWEEN 1 AND 12 "
        f"THEN concat(get({_months_sql()}, {m} - 1), ' de ', CAST({y} AS STRING)) END"
    )


def _full_date_sql(text: str) -> str:
    parts = f"split({text}, '-')"
    ints = [f"try_cast(get({parts}, {i}) AS INT)" for i in range(3)]
    return (
        f"CASE WHEN size({parts}) = 3 AND {ints[0]} BETWEEN 1 AND 9999 AND {ints[1]} IS NOT NULL AND {ints[2]} IS NOT NULL "
        f"THEN try_to_date(format_string('%04d-%02d-%02d', {ints[0]}, {ints[1]}, {ints[2]}), 'yyyy-MM-dd') END"
    )


def adaptive_date_sql(text: str, as_of: str, days: int = ADAPTIVE_DAYS) -> str:
    """SQL: ``DD/MM`` (as written) within ``days`` of ``as_of`` either way, else ``Mon de YYYY``."""
    d = _full_date_sql(text)
    parts = f"split({text}, '-')"
    return (
        f"CASE WHEN {d} IS NULL THEN NULL "
        f"WHEN abs(datediff({d}, DATE {sql_text(as_of)})) <= {days} THEN concat(get({parts}, 2), '/', get({parts}, 1)) "
        f"ELSE concat(get({_months_sql()}, month({d}) - 1), ' de ', CAST(year({d}) AS STRING)) END"
    )


def is_upcoming_sql(text: str, as_of: str) -> str:
    """SQL: the date is valid and strictly after ``as_of``; never NULL."""
    return f"coalesce({_full_date_sql(text)} > DATE {sql_text(as_of)}, false)"


def split_list_sql(text: str, keep_empty: bool = False) -> str:
    """SQL: comma-separated text as a trimmed list; empties dropped unless ``keep_empty``."""
    items = f"transform(split(coalesce({text}, ''), ','), x -> trim(x))"
    return items if keep_empty else f"filter({items}, x -> x != '')"


def prioritize_sql(items: str, terms: str, n: int = 6) -> str:
    """SQL: items containing any term (ignoring case) first, order kept within both groups, first ``n``."""
    hit = f"exists({terms}, t -> t != '' AND contains(lower(x), lower(t)))"
    return f"slice(concat(filter({items}, x -> {hit}), filter({items}, x -> NOT {hit})), 1, {n})"


def merged_providers_sql() -> str:
    """SQL: streaming then rent-or-buy providers as ``struct(name, logo)``, logos paired by position
    (missing ones ``''``), nameless entries dropped, repeated names (ignoring case) keeping the first."""

    def pairs(names: str, logos: str) -> str:
        n = split_list_sql(names)
        lg = split_list_sql(logos, keep_empty=True)
        return f"transform(arrays_zip({n}, {lg}), z -> named_struct('name', coalesce(z['0'], ''), 'logo', coalesce(z['1'], '')))"

    allp = f"filter(concat({pairs('streaming_providers', 'streaming_provider_logos')}, {pairs('rent_buy_providers', 'rent_buy_provider_logos')}), p -> p.name != '')"
    return f"filter({allp}, (p, i) -> array_position(transform({allp}, q -> lower(q.name)), lower(p.name)) = i + 1)"


def availability_sql(as_of: str) -> str:
    """SQL: in theaters (until the adaptive end date), else the next episode when season, episode
    and date are all known, else coming soon, else NULL."""
    end = adaptive_date_sql("theater_end_date", as_of)
    nxt = adaptive_date_sql("next_episode_air_date", as_of)
    soon = f"CASE WHEN {is_upcoming_sql('air_date', as_of)} THEN {adaptive_date_sql('air_date', as_of)} END"
    return (
        "CASE WHEN coalesce(in_theaters, false) THEN "
        f"CASE WHEN {end} IS NOT NULL THEN concat('Em cartaz até ', {end}) ELSE 'Em cartaz' END "
        "WHEN coalesce(next_episode_season_number, 0) != 0 AND coalesce(next_episode_number, 0) != 0 "
        f"AND {nxt} IS NOT NULL THEN format_string('T%d E%d estreia em %s', next_episode_season_number, next_episode_number, {nxt}) "
        f"WHEN {soon} IS NOT NULL THEN concat('Em breve · ', {soon}) END"
    )
