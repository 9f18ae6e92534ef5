"""Name and text helpers as Column expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reseller and plan suffixes removed from provider names, tried in this order; only the first match
# (ignoring case) is removed.
PROVIDER_SUFFIXES: tuple[str, ...] = (
    " Amazon Channels",
    " Amazon Channel",
    " Apple TV Channels",
    " Apple TV Channel",
    " Apple Channels",
    " Apple Channel",
    " Plus Premium",
    " Premium",
    " Standard with Ads",
    " with Ads",
)

# Exact (case-sensitive) renames applied after the suffix is removed.
PROVIDER_OVERRIDES: dict[str, str] = {
    "Paramount Plus": "Paramount+",
    "Paramount": "Paramount+",
    "MGM Plus": "MGM+",
    "Claro video": "Claro Video",
}


def strip_spaces(c: Column) -> Column:
    """Remove spaces at both ends (only the space character, as SQL ``trim``)."""
    return F.trim(c)


def canonical_name_sql(
    name: str,
    suffixes: Sequence[str] = PROVIDER_SUFFIXES,
    overrides: dict[str, str] | None = None,
) -> str:
    """SQL: canonical platform name of the column ``name``."""
    overrides = PROVIDER_OVERRIDES if overrides is None else overrides
    trimmed = f"trim({name})"
    whens = " ".join(
        f"WHEN lower({trimmed}) LIKE {_sql_literal('%' + _like_escape(sfx.lower()))} "
        f"THEN substring({trimmed}, 1, length({trimmed}) - {len(sfx)})"
        for sfx in suffixes
    )
    stripped = f"(CASE {whens} ELSE {trimmed} END)"
    renames = " ".join(f"WHEN {stripped} = {_sql_literal(k)} THEN {_sql_literal(v)}" for k, v in overrides.items())
    return f"(CASE {renames} ELSE {stripped} END)"


def canonical_name(name: str, suffixes: Sequence[str] = PROVIDER_SUFFIXES, overrides: dict[str, str] | None = None) -> Column:
    """Canonical platform name: trimmed, first matching suffix removed (ignoring case), then exact
    overrides. Takes the name of the column."""
    return F.expr(canonical_name_sql(name, suffixes, overrides))


def _like_escape(text: str) -> str:
    return text.replace("\\", "\\\\").replace("%", "\\%").replace("_", "\\_")


def _sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def blank_to_null(c: Column) -> Column:
    """NULL when the text is NULL or empty after trimming spaces; otherwise the text unchanged."""
    return F.when(F.trim(c) != "", c)


def first_non_blank(*cols: Column) -> Column:
    """The first argument that is non-blank after trimming, unchanged."""
    return F.coalesce(*[blank_to_null(c) for c in cols])


def first_chars(c: Column, n: int) -> Column:
    """The first ``n`` characters of non-empty text, else NULL."""
    return F.when(F.length(c) > 0, F.substring(c, 1, n))


def strip_whitespace(c: Column) -> Column:
    """Remove leading and trailing white space of any kind (tabs, newlines, spaces)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")
