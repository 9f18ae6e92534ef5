"""Sharding by histogram sort: splitters from exact byte counts, then one exchange."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SIGN = 1 << 63
DIGIT = 12


def _unsigned(name: str) -> Column:
    """A long whose bits, read as unsigned, sort like the signed number."""
    return F.col(name).bitwiseXOR(F.lit(-SIGN))


def _bits(first: int, width: int) -> Column:
    """``width`` bits of the 128-bit key ``(group_key, row_key)`` from bit ``first``; they lie in one of its halves."""
    half, at = ("group_key", first) if first < 64 else ("row_key", first - 64)
    return F.shiftrightunsigned(_unsigned(half), 64 - at - width).bitwiseAND(F.lit((1 << width) - 1))


def _starts_with(prefix: int, bits: int) -> Column:
    if bits == 0:
        return F.lit(True)
    if bits <= 64:
        return F.shiftrightunsigned(_unsigned("group_key"), 64 - bits) == F.lit(_signed(prefix))
    first, rest = divmod(prefix, 1 << (bits - 64))
    return (F.col("group_key") == first - SIGN) & (F.shiftrightunsigned(_unsigned("row_key"), 128 - bits) == F.lit(_signed(rest)))


def _signed(value: int) -> int:
    return value - (1 << 64) if value >= SIGN else value


def find_splitters(keys: DataFrame, shards: int, tolerance: float) -> list[int]:
    """Keys at which ``keys`` (``group_key, row_key, size``) falls into ``shards`` ranges of near equal size.

    Each round sums the exact sizes below 4,096 candidate boundaries in every range that still holds an unsettled
    splitter. A splitter settles at the boundary nearest to its target once that is within ``tolerance`` of a
    shard's size, or no key lies between. The driver sees at most ``4096 * (shards - 1)`` sums a round.
    """
    total = keys.agg(F.sum("size")).first()[0] or 0
    settled = [1 << 128] * (shards - 1)
    open_ranges = {(0, 0): list(range(shards - 1))}
    bits = 0
    while open_ranges and total:
        width = min(DIGIT, 64 - bits % 64)
        ranges = list(open_ranges)
        which = reduce(lambda chain, i: chain.when(_starts_with(ranges[i][0], bits), F.lit(i)), range(1, len(ranges)), F.when(_starts_with(ranges[0][0], bits), F.lit(0)))
        counts = keys.select(which.alias("range"), _bits(bits, width).alias("digit"), "size").where("range is not null")
        found: dict[int, list] = {}
        for r in counts.groupBy("range", "digit").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")).orderBy("range", "digit").collect():
            found.setdefault(r["range"], []).append(r)
        bits += width
        after: dict[tuple[int, int], list[int]] = {}
        for i, (prefix, below) in enumerate(ranges):
            splitters = open_ranges[prefix, below]
            for r in found[i]:
                bucket, end = prefix << width | r["digit"], below + r["size"]
                for s in [s for s in splitters if (s + 1) * total <= end * shards]:
                    target = (s + 1) * total / shards
                    splitters = [x for x in splitters if x != s]
                    if min(target - below, end - target) <= tolerance * total / shards or r["n"] == 1 or bits == 128:
                        settled[s] = (bucket + (end - target < target - below)) << (128 - bits)
                    else:
                        after.setdefault((bucket, below), []).append(s)
                below = end
        open_ranges = after
    return settled


def shard_rows(rows: DataFrame, shards: int = 16, tolerance: float = 0.002, block_rows: int = 20_000) -> DataFrame:
    """Adds ``shard`` (from 0) and ``slot`` (place in the shard, gapless from 0) so that shards have near equal sizes.

    ``rows`` has ``group_key`` and ``row_key`` (longs; null counts as 0) and ``size``. Shards are ranges of that key,
    so rows of a group share a shard unless it holds more than the tolerance on either side of a boundary; then the
    group is split by ``row_key``. Rows equal in both keys stay together. The rows are exchanged once, in blocks of
    about ``block_rows``, so a shard of any size is numbered by many tasks. An empty table gives no rows.
    """
    rows = rows.withColumns({k: F.coalesce(F.col(k).cast("long"), F.lit(0)) for k in ("group_key", "row_key")})
    splitters = find_splitters(rows.select("group_key", "row_key", "size"), shards, tolerance)

    def from_splitter(key: int) -> Column:
        if key >= 1 << 128:
            return F.lit(0)
        first, second = (x - SIGN for x in divmod(key, 1 << 64))
        return ((F.col("group_key") > first) | ((F.col("group_key") == first) & (F.col("row_key") >= second))).cast("int")

    blocks = max(1, round(rows.count() / shards / block_rows))
    placed = rows.withColumns({"shard": reduce(Column.__add__, map(from_splitter, splitters), F.lit(0)), "_block": F.pmod(F.xxhash64("row_key", "group_key"), F.lit(blocks))})
    before = Window.partitionBy("shard").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("shard", "_block").agg(F.count(F.lit(1)).alias("_rows")).select("shard", "_block", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    numbered = placed.withColumn("_place", F.row_number().over(Window.partitionBy("shard", "_block").orderBy("group_key", "row_key")) - 1)
    return numbered.join(starts, ["shard", "_block"]).withColumn("slot", F.col("_start") + F.col("_place")).drop("_block", "_start", "_place")
