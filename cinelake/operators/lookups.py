"""Dimension lookups that keep list order: genres, language and country labels, related titles.

Each lookup explodes a list with its position, joins the dimension by key and aggregates back in
position order. The input is already clustered by its title key, so the aggregation needs no second
shuffle; the dimension side is broadcast only when Spark measures it under the broadcast threshold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def resolve_genres(titles: DataFrame, genres: DataFrame, keys: Sequence[str] = ("media_type", "id")) -> DataFrame:
    """``genre_names``: names of ``genre_ids`` in list order, joined with ``", "``.

    An id with several names contributes each, ordered by name; unknown ids and NULL names are
    skipped. Empty or NULL ``genre_ids`` give NULL; a non-empty list with no known name gives ``""``.
    """
    keys = list(keys)
    exploded = titles.select(*keys, F.posexplode("genre_ids").alias("pos", "genre_id"))
    dim = genres.where(F.col("name").isNotNull()).select("media_type", F.col("id").alias("genre_id"), "name")
    named = exploded.join(dim, ["media_type", "genre_id"], "inner")
    agg = named.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("pos", "name"))).alias("_names"))
    out = titles.join(agg, keys, "left")
    joined = F.array_join(F.transform(F.coalesce(F.col("_names"), F.array()), lambda e: e["name"]), ", ")
    return out.withColumn("genre_names", F.when(F.size(F.coalesce("genre_ids", F.array())) > 0, joined)).drop("_names")


def label_codes(
    df: DataFrame,
    codes: str,
    dim: DataFrame,
    dim_key: str,
    label: Column,
    out: str,
    keys: Sequence[str] = ("media_type", "id"),
) -> DataFrame:
    """``out``: labels of the ``codes`` array in order, joined with ``", "``; each code's label is
    ``label`` over the dimension row, else the code itself. Empty or NULL lists give NULL."""
    keys = list(keys)
    exploded = df.select(*keys, F.posexplode(codes).alias("pos", "code"))
    d = dim.select(F.col(dim_key).alias("code"), label.alias("label"))
    lab = exploded.join(d, "code", "left").select(*keys, "pos", F.coalesce("label", "code").alias("label"))
    agg = lab.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("pos", "label"))).alias("_labels"))
    joined = df.join(agg, keys, "left")
    text = F.array_join(F.transform("_labels", lambda e: e["label"]), ", ")
    return joined.withColumn(out, F.when(F.size(F.coalesce(codes, F.array())) > 0, text)).drop("_labels")


def lookup_label(df: DataFrame, key: Column, dim: DataFrame, dim_key: str, label: Column, out: str) -> DataFrame:
    """``out``: ``label`` of the dimension row whose ``dim_key`` equals ``key`` (NULL if none)."""
    d = dim.select(F.col(dim_key).alias("_lk"), label.alias(out))
    return df.join(d, key == F.col("_lk"), "left").drop("_lk")
