"""What the corpus operators share: table access and working tables in the shared folder."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.session import new_folder, stored

__all__ = ["WORD", "new_folder", "pairs_between_components", "read_table", "stored"]

#: Scripts that set no blanks between words: Thai to Tibetan, Burmese, Khmer, kana and Chinese characters.
_UNSPACED = "\u0e01-\u0fff\u1000-\u109f\u1780-\u17ff\u3041-\u30ff\u3400-\u9fff\uf900-\ufaff"
#: A word, or a single character of such a script.
WORD = re.compile(rf"[^\W_{_UNSPACED}]+|[{_UNSPACED}]")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _pairs(rows: pa.Table, fits: Callable[[np.ndarray, np.ndarray], np.ndarray], chunk: int = 1_000_000) -> Iterator[pa.RecordBatch]:
    """Pairs inside each unit of ``rows``, which are sorted by unit: all units at once, one distance between rows at a time."""
    ids, component, side, unit = (rows[k].to_numpy() for k in ("id", "component", "side", "unit"))
    traits = rows["traits"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
    found, waiting, a = [], 0, np.arange(len(ids))
    for lag in range(1, len(ids)):
        a = a[: np.searchsorted(a, len(ids) - lag)]
        a = a[unit[a] == unit[a + lag]]
        if not len(a):
            break
        # Side 0 is a block compared with itself; sides 1 and 2 are two blocks compared with each other.
        fresh = a[(component[a] != component[a + lag]) & ((side[a] == 0) | (side[a] != side[a + lag]))]
        fresh = fresh[fits(traits[fresh], traits[fresh + lag])]
        found.append((ids[fresh], ids[fresh + lag]))
        waiting += len(fresh)
        if waiting > chunk:
            yield _pair_batch(found)
            found, waiting = [], 0
    if found:
        yield _pair_batch(found)


def _pair_batch(found: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    a, b = (np.concatenate(x) for x in zip(*found, strict=True))
    return pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], names=["a", "b"])


def pairs_between_components(members: DataFrame, fits: Callable[[np.ndarray, np.ndarray], np.ndarray], block_rows: int = 1024) -> DataFrame:
    """All pairs ``a < b`` of ids that share a bucket but no component, and whose traits fit.

    ``members``: ``bucket long, id long, component long, traits array<long>``, traits of one length. ``fits`` takes the
    traits of the first and of the second ids as two matrices and returns a mask. A bucket of any size is compared in
    blocks of about ``block_rows``; one whose ids are all in one component is passed over.
    """
    open_ = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    placed = members.join(open_.select("bucket", F.ceil(F.col("n") / block_rows).alias("blocks")), "bucket").withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
    met = placed.withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    side = F.when(F.col("block") == F.col("with"), 0).when(F.col("block") < F.col("with"), 1).otherwise(2).alias("side")
    met = met.select("id", "component", "traits", side, F.xxhash64("bucket", F.least("block", "with"), F.greatest("block", "with")).alias("unit"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            held = rows if held is None else pa.concat_tables([held, rows])
            unit = held["unit"].to_numpy()
            whole = int(np.searchsorted(unit, unit[-1])) if len(unit) else 0
            if whole:
                yield from _pairs(held.slice(0, whole), fits)
                held = held.slice(whole)
        if held is not None and len(held):
            yield from _pairs(held, fits)

    return met.repartition("unit").sortWithinPartitions("unit").mapInArrow(compare, "a long, b long").distinct()
