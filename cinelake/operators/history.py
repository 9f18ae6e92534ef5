"""Histories of repeated checks: unbroken runs of what each check lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Checks of one title that one task takes at a time.
BLOCK = 1024


def numbered_checks(checks: DataFrame, key: list[str], time: str, uid: str) -> DataFrame:
    """``checks`` with their place ``n`` among those of their ``key``, from 0, by ``time``, then ``uid``.

    Places are counted within hours first, and the hours of a key added up then, so no task orders all checks of a key.
    """
    hourly = checks.withColumn("_hour", F.date_trunc("hour", time))
    counts = hourly.groupBy(*key, "_hour").agg(F.count(F.lit(1)).alias("_count"))
    before = Window.partitionBy(*key).orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*key, "_hour", F.coalesce(F.sum("_count").over(before), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy(*key, "_hour").orderBy(time, uid))
    return hourly.withColumn("_place", place).join(offsets, [*key, "_hour"]).withColumn("n", F.col("_before") + F.col("_place") - 1).drop("_hour", "_place", "_before")


def listing_runs(checks: DataFrame, listed: DataFrame, key: list[str], item: list[str], time: str, label: str) -> DataFrame:
    """Unbroken runs of checks that list an item: ``run`` from 1, ``first`` and ``last`` time, ``until``, ``checks``, ``label``.

    ``checks`` has a row for each check (``key``, ``n`` from ``numbered_checks``, ``time``), also for those that list
    nothing. ``listed`` has one row for each item of each check (``key``, ``n``, ``time``, ``item``, ``label``). A run
    ends where the next check of the key does not list the item; ``until`` is the time of that check, and ``label``
    comes from the last one of the run. Null item columns are values like others.

    Runs are found in blocks of checks and then joined across them, so a key with very many checks is spread over tasks.
    """
    of = [*key, *item]
    in_block = [*of, "_block"]
    rows = listed.withColumn("_block", F.floor(F.col("n") / BLOCK))
    # Within a run, place among all checks and place among those that list the item grow alike.
    rows = rows.withColumn("_run", F.col("n") - F.row_number().over(Window.partitionBy(*in_block).orderBy("n")))
    parts = rows.groupBy(*in_block, "_run").agg(
        F.min("n").alias("_from"), F.max("n").alias("_to"), F.min(time).alias("first"), F.max(F.struct("n", time, label)).alias("_last"), F.count(F.lit(1)).alias("checks")
    )
    blocks = parts.groupBy(*in_block).agg(F.min("_from").alias("_low"), F.max("_to").alias("_high"), F.count(F.lit(1)).alias("_runs"))
    order = Window.partitionBy(*of).orderBy("_block")
    goes_on = F.coalesce(F.lag("_high").over(order) == F.col("_low") - 1, F.lit(False)).cast("int")
    blocks = blocks.withColumn("_goes_on", goes_on)
    # The number that the first run of the block has among all runs of the item.
    blocks = blocks.withColumn("_start", F.sum(F.col("_runs") - F.col("_goes_on")).over(order) - F.col("_runs") + 1)
    blocks = blocks.select(*[F.col(c).alias(f"_{c}") for c in in_block], "_start")
    same = [parts[c].eqNullSafe(blocks[f"_{c}"]) for c in in_block]
    joined = parts.join(blocks, same).drop(*[f"_{c}" for c in in_block])
    run = (F.col("_start") + F.row_number().over(Window.partitionBy(*in_block).orderBy("_from")) - 1).cast("int")
    runs = joined.withColumn("run", run).groupBy(*of, "run").agg(F.min("first").alias("first"), F.max("_last").alias("_last"), F.sum("checks").alias("checks"))
    ends = checks.select(*key, (F.col("n") - 1).alias("_end"), F.col(time).alias("until"))
    runs = runs.withColumn("_end", F.col("_last.n")).join(ends, [*key, "_end"], "left")
    return runs.select(*of, "run", "first", F.col(f"_last.{time}").alias("last"), "until", "checks", F.col(f"_last.{label}").alias(label))
