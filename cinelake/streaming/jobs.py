"""Structured Streaming jobs over landed log files.

Each job reads a folder of Parquet log files as a file stream with an explicit schema, keeps its
state in a checkpoint under the session's shared folder, and writes every micro-batch with
``foreachBatch`` into a folder named by the batch id. A replayed batch overwrites its own folder, so
replays are idempotent, and a restart resumes from the checkpoint without loss or double counting.
The current table is the latest row per key over all batch folders.

``run`` drives a query to the end of the available input (``availableNow``), one file per batch.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import timedelta

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.query import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from cinelake.operators.dedupe import keep_best
from cinelake.sources import sinks
from cinelake.sources.landed import detail_index


def file_stream(spark: SparkSession, source_dir: str, schema: T.StructType, files_per_batch: int = 1) -> DataFrame:
    """A Parquet file stream of ``source_dir``, oldest files first."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", "false")
        .parquet(source_dir)
    )


def batch_writer(out_dir: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch sink: each batch's rows replace the folder of that batch id."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_batch", F.lit(batch_id)).write.mode("overwrite").parquet(f"{out_dir}/_batch={batch_id}")

    return write


def start_batches(stream: DataFrame, apply: Callable[[DataFrame, int], None], checkpoint_dir: str, mode: str = "update") -> StreamingQuery:
    """Gives ``apply`` each micro-batch up to the end of the available input."""
    q = stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint_dir).foreachBatch(apply).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return q


def run(stream: DataFrame, out_dir: str, checkpoint_dir: str, mode: str = "update") -> StreamingQuery:
    """Run a streaming query to the end of the available input."""
    return start_batches(stream, batch_writer(out_dir), checkpoint_dir, mode)


def current_table(spark: SparkSession, out_dir: str, schema: T.StructType, key: Sequence[str]) -> DataFrame:
    """Latest emitted row per key across all batch folders (empty before the first batch)."""
    full = T.StructType(list(schema.fields) + [T.StructField("_batch", T.LongType())])
    if not sinks.path_exists(spark, out_dir):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(full).parquet(out_dir)
    return keep_best(rows, list(key), [F.col("_batch").desc()]).drop("_batch")


# ---------------------------------------------------------------------------------------------------
# Change log


def change_state(changes: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per catalog title: latest ``changed_at`` and number of change rows (repeats counted).

    Works on a stream or a table. The catalog is a static table of ``(media_type, id)``; changes
    never add titles. No watermark: replayed or late rows update their title's state like others.
    """
    known = changes.where(F.col("id").isNotNull()).join(catalog, ["media_type", "id"], "left_semi")
    return known.groupBy("media_type", "id").agg(F.max("changed_at").alias("last_changed_at"), F.count(F.lit(1)).alias("changes"))


CHANGE_STATE = T.StructType(
    [
        T.StructField("media_type", T.StringType()),
        T.StructField("id", T.LongType()),
        T.StructField("last_changed_at", T.TimestampNTZType()),
        T.StructField("changes", T.LongType()),
    ]
)


def stream_changes(spark: SparkSession, source_dir: str, schema: T.StructType, catalog: DataFrame, state_dir: str) -> DataFrame:
    """Apply the landed change-log files as a stream and return the current per-title state."""
    stream = change_state(file_stream(spark, source_dir, schema), catalog)
    run(stream, f"{state_dir}/out", f"{state_dir}/checkpoint")
    return current_table(spark, f"{state_dir}/out", CHANGE_STATE, ["media_type", "id"])


# ---------------------------------------------------------------------------------------------------
# Detail upserts


DETAIL_STATE = T.StructType(
    [
        T.StructField("media_type", T.StringType()),
        T.StructField("id", T.LongType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("fetch_id", T.LongType()),
        T.StructField("year", T.StringType()),
    ]
)


def latest_detail_state(fetches: DataFrame) -> DataFrame:
    """Per title: the latest good fetch with a release date (greatest fetched_at, then fetch_id).

    A max over ``(fetched_at, fetch_id)`` does not depend on arrival order, so any batching gives
    the same state; failed and malformed fetches never reach it.
    """
    good = detail_index(fetches).where(F.col("good") & (F.length("date_text") > 0))
    best = good.groupBy("media_type", "id").agg(
        F.max(F.struct("fetched_at", "fetch_id", F.substring("date_text", 1, 4).alias("year"))).alias("b")
    )
    return best.select("media_type", "id", "b.fetched_at", "b.fetch_id", "b.year")


def stream_detail_upserts(spark: SparkSession, source_dir: str, schema: T.StructType, state_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Keep one latest detail row per title from the fetch log read as a stream.

    Malformed bodies with status 200 are written to a quarantine folder as they arrive.
    """
    raw = file_stream(spark, source_dir, schema, files_per_batch)
    indexed = detail_index(raw)
    bad = indexed.where((F.col("status") == 200) & ~F.col("good")).select("fetch_id", "media_type", "id", "fetched_at")
    bq = (
        bad.writeStream.outputMode("append")
        .option("checkpointLocation", f"{state_dir}/quarantine_checkpoint")
        .format("parquet")
        .option("path", f"{state_dir}/quarantine")
        .trigger(availableNow=True)
        .start()
    )
    run(latest_detail_state(raw), f"{state_dir}/out", f"{state_dir}/checkpoint")
    bq.awaitTermination()
    return current_table(spark, f"{state_dir}/out", DETAIL_STATE, ["media_type", "id"])


# ---------------------------------------------------------------------------------------------------
# Search activity


ACTIVITY = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("hour", T.TimestampNTZType()),
        T.StructField("requests", T.LongType()),
        T.StructField("searches", T.LongType()),
        T.StructField("logins", T.LongType()),
    ]
)


def hourly_activity(log: DataFrame) -> DataFrame:
    """Requests, searches and logins per user and hour."""
    return log.groupBy("user_id", F.date_trunc("hour", "ts").cast("timestamp_ntz").alias("hour")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("action") == "search").alias("searches"),
        F.count_if(F.col("action") == "login").alias("logins"),
    )


def _summed(counts: DataFrame) -> DataFrame:
    return counts.groupBy("user_id", "hour").agg(*[F.sum(c).alias(c) for c in ("requests", "searches", "logins")])


def stream_search_activity(spark: SparkSession, source_dir: str, schema: T.StructType, state_dir: str, delay_hours: int = 2) -> DataFrame:
    """Hourly per-user activity from the search log read as a stream.

    Each micro-batch stores its own counts. An hour is emitted once, as soon as the log has moved ``delay_hours`` past
    its end. Rows that arrive later still count: they are emitted as an addition to their hour. The result also holds
    the hours that are still open when the input ends.
    """
    counts_dir, out_dir = f"{state_dir}/counts", f"{state_dir}/out"
    kind = T.StructType([*ACTIVITY.fields, T.StructField("_batch", T.LongType())])

    def open_from(counts: DataFrame):
        """The first hour that is not yet final."""
        last = counts.agg(F.max("hour")).first()[0]
        return None if last is None else last - timedelta(hours=delay_hours)

    def apply(batch: DataFrame, batch_id: int) -> None:
        hourly_activity(batch).write.mode("overwrite").parquet(f"{counts_dir}/_batch={batch_id}")
        counts = spark.read.schema(kind).parquet(counts_dir).where(F.col("_batch") <= batch_id)
        before, now = open_from(counts.where(F.col("_batch") < batch_id)), open_from(counts)
        if now is None:
            return
        was_final = F.lit(False) if before is None else F.col("hour") < F.lit(before)
        final = counts.where((F.col("hour") < F.lit(now)) & ~was_final)
        late = counts.where(was_final & (F.col("_batch") == batch_id))
        _summed(final.unionByName(late)).write.mode("overwrite").parquet(f"{out_dir}/_batch={batch_id}")

    start_batches(file_stream(spark, source_dir, schema), apply, f"{state_dir}/checkpoint", mode="append")
    if not sinks.path_exists(spark, out_dir):
        return spark.createDataFrame([], ACTIVITY)
    counts = spark.read.schema(kind).parquet(counts_dir)
    still_open = counts.where(F.col("hour") >= F.lit(open_from(counts)))
    return _summed(spark.read.schema(kind).parquet(out_dir).unionByName(still_open))


# ---------------------------------------------------------------------------------------------------
# Request quota


ADMISSION = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("admitted", T.BooleanType()),
        T.StructField("remaining", T.IntegerType()),
        T.StructField("retry_after", T.LongType()),
    ]
)

QUOTA_STATE = T.StructType([T.StructField("admitted_us", T.ArrayType(T.LongType()))])


def admission_stream(log: DataFrame, seconds: int, limit: int, late: str = "1 hour") -> DataFrame:
    """Per-user sliding quota with ``applyInPandasWithState``: only admitted requests count.

    State per user is at most ``limit`` admitted timestamps, so it stays small however busy the user. It goes once the
    window has passed, by the time of the log, which may be ``late`` by so much.
    """
    window_us = seconds * 1_000_000

    # Defined inside so that it travels with the task closure.
    def _admit(rows: pd.DataFrame, window_us: int, limit: int, admitted: list[int]) -> tuple[pd.DataFrame, list[int]]:
        """Sequential admission over one user's rows in (ts, request_id) order."""
        rows = rows.sort_values(["_t", "request_id"], kind="stable")
        out_adm, out_rem, out_retry = [], [], []
        for t in rows["_t"].tolist():
            admitted = [a for a in admitted if a > t - window_us]
            if len(admitted) < limit:
                admitted.append(t)
                out_adm.append(True)
                out_rem.append(limit - len(admitted))
                out_retry.append(0)
            else:
                out_adm.append(False)
                out_rem.append(limit - len(admitted))
                oldest = min(admitted)
                out_retry.append(max(0, -(-(oldest + window_us - t) // 1_000_000)))
        res = pd.DataFrame(
            {"request_id": rows["request_id"].tolist(), "user_id": rows["user_id"].tolist(), "admitted": out_adm, "remaining": out_rem, "retry_after": out_retry}
        )
        return res, admitted[-limit:]

    times = log.withColumn("_time", F.col("ts").cast("timestamp")).withWatermark("_time", late)
    src = times.select("request_id", "user_id", "_time", F.unix_micros("_time").alias("_t"))

    def fn(key, batches, state: GroupState):
        if state.hasTimedOut:
            state.remove()
            return
        admitted = list(state.get[0]) if state.exists else []
        rows = pd.concat(list(batches), ignore_index=True)
        res, admitted = _admit(rows, window_us, limit, admitted)
        state.update((admitted,))
        # Once the window has passed since the user's last admission, there is nothing left to remember.
        state.setTimeoutTimestamp(max(max(admitted) // 1000 + seconds * 1000, state.getCurrentWatermarkMs()) + 1)
        yield res

    return src.groupBy("user_id").applyInPandasWithState(fn, ADMISSION, QUOTA_STATE, "append", GroupStateTimeout.EventTimeTimeout)


def admit_requests(spark: SparkSession, source_dir: str, schema: T.StructType, state_dir: str, action: str = "search", seconds: int = 3600, limit: int = 15) -> DataFrame:
    """Admit requests of ``action`` from the search log read as a stream (files in time order)."""
    log = file_stream(spark, source_dir, schema).where(F.col("action") == action)
    run(admission_stream(log, seconds, limit), f"{state_dir}/out", f"{state_dir}/checkpoint", mode="append")
    return current_table(spark, f"{state_dir}/out", ADMISSION, ["request_id"])
