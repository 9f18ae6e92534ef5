"""From raw documents to training sequences: toxic texts, repeated lines, near duplicates and leaked test items go,
and what is left is packed.

Each stage takes ``(spark, docs, tables_dir)`` and works on all rows that the one before kept. Every stage but the
last returns the columns of ``docs``. Rows with a null text pass the filters. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm.common import read_table, stored
from cinelake.llm.decontamination import build_indexes, leaked_items
from cinelake.llm.line_dedup import drop_repeated_lines
from cinelake.llm.near_duplicates import drop_near_duplicates
from cinelake.llm.packing import pack_documents
from cinelake.llm.queries import TOXIC, fitted_toxicity
from cinelake.llm.toxicity import toxicity


def remove_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents whose most toxic passage scores 0.7 or more."""
    return docs.where(toxicity(docs["text"], fitted_toxicity(spark, docs, tables_dir)) < TOXIC)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one occurrence of each group of similar lines. All documents stay, some with a shorter or empty text."""
    return drop_repeated_lines(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates; empty texts form one group."""
    return drop_near_duplicates(docs)


def remove_benchmark_items(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that hold both the question and the answer of a test item."""
    return docs.where(F.size(leaked_items(docs["text"], build_indexes(read_table(spark, tables_dir, "benchmark")))) == 0)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Training sequences of 1,024 tokens, one row for each piece of a document."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("line dedup", remove_repeated_lines),
    ("near duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_items),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``, each written to the shared folder before the next begins."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
