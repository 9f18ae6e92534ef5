"""Incremental maintenance of partitioned Parquet tables: upsert, group replace, repair, migration.

Each operation computes the new content of only the partitions it touches and writes them with a
dynamic partition overwrite; untouched partitions are never rewritten. New content is materialised
(stored in the shared folder) before a partition that is also being read is overwritten,
so the read never races the write. Partition values and counts are the only data that reach the
driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinelake.operators.dedupe import keep_best
from cinelake.session import stored
from cinelake.sources import sinks


def _partition_values(df: DataFrame, by: Sequence[str]) -> list[dict]:
    return [r.asDict() for r in df.select(*by).distinct().collect()]


def _materialise(df: DataFrame) -> DataFrame:
    """Cut lineage to the stored table before overwriting partitions of it."""
    return stored(df, "new-content")


def _within(df: DataFrame, by: Sequence[str], parts: list[dict]) -> DataFrame:
    """Rows of the given partitions, by constants that prune the scan. The partitions of a table are few."""
    key = F.concat_ws("/", *[F.coalesce(F.col(c).cast("string"), F.lit("\0")) for c in by])
    return df.where(key.isin(["/".join("\0" if p[c] is None else str(p[c]) for c in by) for p in parts]))


def upsert(spark: SparkSession, path: str, incoming: DataFrame, key: Sequence[str], by: Sequence[str], schema: T.StructType) -> DataFrame:
    """Apply ``incoming`` to the table at ``path``: within the partitions ``incoming`` touches, its rows
    replace stored rows of the same ``key`` (wherever in the batch that key sits) and the rest stay.

    Empty input writes nothing. Returns the stored rows that were replaced (for translation reuse).
    """
    key, by = list(key), list(by)
    if incoming.isEmpty():
        return spark.createDataFrame([], schema)
    existing = sinks.read_or_empty(spark, path, schema)
    touched = incoming.select(*by).distinct()
    in_touched = existing.join(touched, by, "left_semi")
    keep = in_touched.join(incoming.select(*key).distinct(), key, "left_anti")
    replaced = _materialise(in_touched.join(incoming.select(*key).distinct(), key, "left_semi"))
    new_content = _materialise(keep.unionByName(incoming.select(*existing.columns)))
    sinks.overwrite_partitions(new_content, path, by)
    return replaced


def replace_groups(
    spark: SparkSession, path: str, incoming: DataFrame, refreshed: DataFrame, group_key: Sequence[str], by: Sequence[str], schema: T.StructType
) -> list[dict]:
    """Replace every stored row of each refreshed group with the group's new rows.

    ``refreshed`` lists the groups fetched successfully (including those with zero new rows);
    ``incoming`` holds their new rows. Partitions that end up with no rows are removed. Returns the
    removed partitions.
    """
    group_key, by = list(group_key), list(by)
    existing = sinks.read_or_empty(spark, path, schema)
    old_parts = existing.join(refreshed, group_key, "left_semi").select(*by).distinct()
    touched = _partition_values(old_parts.unionByName(incoming.select(*by).distinct()), by)
    if not touched:
        return []
    keep = _within(existing, by, touched).join(refreshed, group_key, "left_anti")
    new_content = _materialise(keep.unionByName(incoming.select(*existing.columns)))
    filled = _partition_values(new_content, by)
    if filled:
        sinks.overwrite_partitions(new_content, path, by)
    emptied = [p for p in touched if p not in filled]
    for p in emptied:
        sinks.remove_partition(spark, path, p)
    return emptied


def dirty_partitions(df: DataFrame, by: Sequence[str], key: Sequence[str]) -> DataFrame:
    """Partitions of ``by`` that hold a repeated ``key``, with a ``dirty`` flag per partition."""
    per_key = df.groupBy(*by, *key).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.groupBy(*by).agg(F.max(F.col("_n") > 1).alias("dirty"))


def repair_duplicates(
    spark: SparkSession,
    path: str,
    by: Sequence[str],
    key: Sequence[str],
    order: Sequence[Column],
    schema: T.StructType,
    partitions: DataFrame | None = None,
) -> DataFrame:
    """Dedup the stored table inside each partition and rewrite only partitions that change.

    ``partitions`` (rows of the ``by`` columns) limits the repair to those partitions; the scan is
    pruned to them. Returns every kept row with ``dirty`` telling whether its partition held a
    duplicate.
    """
    by, key = list(by), list(key)
    stored = sinks.read_or_empty(spark, path, schema)
    if partitions is not None:
        stored = stored.join(F.broadcast(partitions.select(*by).distinct()), by, "left_semi")
    flags = dirty_partitions(stored, by, key)
    best = keep_best(stored, [*by, *key], list(order))
    f = flags.select(*[F.col(c).alias(f"_p_{c}") for c in by], "dirty")
    cond = [best[c].eqNullSafe(f[f"_p_{c}"]) for c in by]
    flagged = _materialise(best.join(f, cond, "left").drop(*[f"_p_{c}" for c in by]))
    dirty_rows = flagged.where("dirty").drop("dirty")
    if not dirty_rows.isEmpty():
        sinks.overwrite_partitions(dirty_rows, path, by)
    return flagged


def migrate_column(spark: SparkSession, path: str, old: str, new: str, by: Sequence[str]) -> DataFrame:
    """Rename column ``old`` to ``new`` across the partitions of a stored table.

    Each row keeps ``coalesce(new, old)``. Partitions without any ``old`` value (already migrated, or
    empty) are skipped; a rerun therefore rewrites nothing. Returns the whole migrated table with
    ``remaining_nulls``: rows per partition whose value is still NULL.
    """
    by = list(by)
    table = spark.read.option("mergeSchema", "true").parquet(path)
    if old in table.columns:
        if new not in table.columns:
            table = table.withColumn(new, F.lit(None).cast(table.schema[old].dataType))
        todo = table.groupBy(*by).agg(F.count_if(F.col(old).isNotNull()).alias("_old")).where("_old > 0").select(*by)
        if not todo.isEmpty():
            rows = table.join(todo, by, "left_semi").withColumn(new, F.coalesce(F.col(new), F.col(old))).drop(old)
            sinks.overwrite_partitions(_materialise(rows), path, by)
        table = spark.read.option("mergeSchema", "true").parquet(path)
        if old in table.columns:
            table = table.withColumn(new, F.coalesce(F.col(new), F.col(old))).drop(old)
    nulls = table.groupBy(*by).agg(F.count_if(F.col(new).isNull()).alias("remaining_nulls"))
    return table.join(nulls, by, "left")
