"""Table sinks on plain Parquet folders, and the matching readers.

Plain Parquet has no transactions, so each table has one writer. Partitioned tables are replaced
partition by partition (dynamic overwrite): partitions absent from the output are left untouched.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinelake.functions.nested import sql_text


def _jvm_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _jvm_path(spark, path)
    return bool(fs.exists(jpath))


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet table, or an empty frame of ``schema`` if the folder does not exist.

    Only a missing path counts as "no data"; any other read error propagates.
    """
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def overwrite_partitions(df: DataFrame, path: str, by: list[str]) -> None:
    """Replace exactly the partitions of ``by`` present in ``df``; others stay as they are.

    Rows are clustered by the partition columns first so each task writes few files; a large partition is split
    over several tasks.
    """
    (
        df.hint("rebalance", *by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*by)
        .parquet(path)
    )


def overwrite_snapshot(df: DataFrame, path: str) -> None:
    """Replace a whole unpartitioned table."""
    df.write.mode("overwrite").parquet(path)


def publish(df: DataFrame, path: str, by: list[str], probe: DataFrame | None = None, order: tuple[Column, ...] = ()) -> int:
    """Full partitioned overwrite that never replaces a table with nothing.

    Empty input keeps the old data and returns 0. ``probe`` may name a cheaper frame that is empty
    exactly when ``df`` is (the driving side of a chain of left joins). The row count is observed
    during the write itself; a write that yields no rows from non-empty input raises. A large partition is written by
    several tasks, and each file is sorted by ``order``.
    """
    if (df if probe is None else probe).isEmpty():
        return 0
    from pyspark.sql import Observation

    seen = Observation("published")
    observed = df.observe(seen, F.count(F.lit(1)).alias("rows"))
    spread = observed.hint("rebalance", *by)
    (
        (spread.sortWithinPartitions(*by, *order) if by or order else spread)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(*by)
        .parquet(path)
    )
    rows = int(seen.get.get("rows", 0))
    if rows == 0:
        raise RuntimeError(f"publish wrote no rows to {path}")
    return rows


def write_json(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """UTF-8 JSON lines; with ``partition_by`` the listed partitions are replaced."""
    writer = df.write.mode("overwrite").option("encoding", "UTF-8")
    if partition_by:
        writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by)
    writer.json(path)


def register_table(spark: SparkSession, name: str, path: str, schema: T.StructType, by: Sequence[str] = (), env: str | None = None) -> str:
    """Makes the table at ``path`` readable by name in every session that shares the catalog; ``env`` suffixes the name.

    The table is external: the catalog holds its schema, partitions and place, and the data stay where they are. A name
    registered before is pointed to the new place.
    """
    full = f"{name}_{env}" if env else name
    columns = T.StructType([f for f in schema.fields if f.name not in by] + [schema[c] for c in by])
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in columns.fields)
    parts = f"PARTITIONED BY ({', '.join(f'`{c}`' for c in by)})" if by else ""
    spark.sql(f"DROP TABLE IF EXISTS `{full}`")
    spark.sql(f"CREATE TABLE `{full}` ({ddl}) USING parquet {parts} LOCATION {sql_text(path)}")
    if by:
        spark.catalog.recoverPartitions(full)
    return full


def remove_partition(spark: SparkSession, path: str, spec: dict[str, str]) -> bool:
    """Delete one partition folder of a table this job writes (used when a rewrite leaves it empty)."""
    sub = "/".join(f"{k}={'__HIVE_DEFAULT_PARTITION__' if v is None else v}" for k, v in spec.items())
    fs, jpath = _jvm_path(spark, f"{path.rstrip('/')}/{sub}")
    if fs.exists(jpath):
        return bool(fs.delete(jpath, True))
    return False
