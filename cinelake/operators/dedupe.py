"""Rank-one deduplication: keep the best row per key under a total order.

All dedups share ``keep_best``: ``row_number() == 1`` over the key with an explicit, total ordering.
Spark plans this as a ``WindowGroupLimit`` that already drops losing rows before the shuffle, so a
key holding a large share of the rows (one daily show refetched all year) is cut down map-side and
never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_best(df: DataFrame, keys: Sequence[str], order: Sequence[Column], rank_col: str = "_rank") -> DataFrame:
    """One row per ``keys``: the first under ``order`` (which must end in a unique tiebreak)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) == 1).drop(rank_col)


def keep_first_landed(records: DataFrame, keys: Sequence[str] = ("media_type", "year", "id")) -> DataFrame:
    """First record per key in arrival order: ``(landed_at, page_uid, position in results)``."""
    return keep_best(records, keys, [F.col("landed_at").asc(), F.col("page_uid").asc(), F.col("pos").asc()])


def dedupe_titles(discover: DataFrame) -> DataFrame:
    """One discover row per ``(media_type, id)``: latest requested year, then highest popularity.

    Year compares as an integer; NULL popularity loses; the lowest source ``page_uid`` breaks ties.
    """
    return keep_best(
        discover,
        ["media_type", "id"],
        [
            F.col("year").try_cast("int").desc_nulls_last(),
            F.col("popularity").desc_nulls_last(),
            F.col("page_uid").asc(),
            F.col("pos").asc(),
        ],
    )


def latest_details(details: DataFrame) -> DataFrame:
    """One detail row per ``(media_type, id)``: the most recently processed fetch.

    Order: ``processed_date``, then ``fetched_at``, then ``fetch_id``, all descending.
    """
    return keep_best(
        details,
        ["media_type", "id"],
        [F.col("processed_date").desc(), F.col("fetched_at").desc(), F.col("fetch_id").desc()],
    )


def latest_fetch(fetches: DataFrame, keys: Sequence[str] = ("media_type", "id")) -> DataFrame:
    """The latest fetch per key by ``(fetched_at, fetch_id)``."""
    return keep_best(fetches, keys, [F.col("fetched_at").desc(), F.col("fetch_id").desc()])


def dedupe_providers(ref: DataFrame, keys: Sequence[str] = ("media_type", "provider_id")) -> DataFrame:
    """One provider row per id: lowest display priority (NULL as 999), then name ascending."""
    return keep_best(
        ref,
        keys,
        [F.coalesce(F.col("display_priority"), F.lit(999)).asc(), F.col("provider_name").asc_nulls_last()],
    )
