"""Session helpers: where jobs keep their own tables and checkpoints."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Lineage cuts, streaming checkpoints and the tables the jobs write all live below it, so that a lost
    executor never takes state with it. The setting is read from the session and never invented here.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for job output and checkpoints")
    return path.rstrip("/")


def lake_dir(spark: SparkSession, tables_dir: str, *parts: str) -> str:
    """Folder for tables derived from ``tables_dir``, one namespace per input folder."""
    tag = hashlib.sha1(tables_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return "/".join([shared_dir(spark), "lake", tag, *parts])


def new_folder(spark: SparkSession, label: str) -> str:
    """Path of a folder that does not exist yet, below the folder that all executors share."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once as Parquet to the shared folder and read back: later steps neither repeat its
    work nor lose it with an executor."""
    path = new_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpoint(df, eager: bool = True):
    """Reliable checkpoint into the shared folder (never a local one)."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=eager)
