"""The corpus jobs over the tables ``documents``, ``pages``, ``embeddings``, ``benchmark`` and ``labels``.

Each takes ``(spark, tables_dir)``, runs one operator over its whole table and returns compact result columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm.common import read_table, stored
from cinelake.llm.decontamination import build_indexes, leaked_items
from cinelake.llm.languages import fit_languages, language
from cinelake.llm.licenses import scan_licenses
from cinelake.llm.line_dedup import repeated_lines
from cinelake.llm.near_duplicates import near_duplicate_groups
from cinelake.llm.packing import pack_documents
from cinelake.llm.sharding import shard_rows
from cinelake.llm.token_files import read_token_files, write_token_files
from cinelake.llm.toxicity import TextScorer, fit_toxicity, toxicity
from cinelake.llm.vector_duplicates import link_vectors
from cinelake.llm.web_archive import mark_revisits, read_records, write_bundles

#: Documents that score this or more count as toxic.
TOXIC = 0.7


def held_out(id_col: str) -> Column:
    """Whether a document's labels are kept for measuring and never learned from."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1


def fitted_toxicity(spark: SparkSession, docs: DataFrame, tables_dir: str) -> TextScorer:
    return fit_toxicity(docs, read_table(spark, tables_dir, "labels").where(~held_out("doc_id")))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 1,024 tokens."""
    pieces = pack_documents(read_table(spark, tables_dir, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages, written to web archives and read back."""
    index = write_bundles(mark_revisits(read_table(spark, tables_dir, "pages")))
    return read_records(spark, index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence labels of every document and the places of licence names in it."""
    start, label = F.transform("places", lambda p: p["start"]), F.transform("places", lambda p: p["label"])
    return scan_licenses(read_table(spark, tables_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min(start).alias("first_word"),
        F.array_max(start).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(label)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(label, "notice_labels")), ",").alias("labels"),
        F.col("license_score").alias("score"),
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard, of 16 with near equal bytes, and its place there. Equal texts stay together where they fit."""
    text = F.col("text").cast("string")
    rows = read_table(spark, tables_dir, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("group_key"),
        F.col("doc_id").alias("row_key"),
    )
    return shard_rows(stored(rows, "shard-keys")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def token_boundaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in the token files, as read back from them."""
    files = write_token_files(read_table(spark, tables_dir, "documents"))
    return read_token_files(spark, files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document. A third of the documents, by a checksum of their ids, is held out from learning."""
    docs = read_table(spark, tables_dir, "documents")
    return docs.select("doc_id", held_out("doc_id").alias("held_out"), toxicity(docs["text"], fitted_toxicity(spark, docs, tables_dir)).alias("score")).withColumn(
        "predicted", (F.col("score") >= TOXIC).cast("int")
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from the languages named for two thirds of them. The others are held out."""
    docs = read_table(spark, tables_dir, "documents")
    found = language(docs["text"], fit_languages(docs.where(~held_out("doc_id"))))
    return docs.select("doc_id", held_out("doc_id").alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score", "found.ambiguous"
    )


def repeated_document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line that has words with its group of similar lines, and whether it is the one to keep."""
    return repeated_lines(read_table(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and how much of its question and answer they hold."""
    docs = read_table(spark, tables_dir, "documents")
    leaks = leaked_items(docs["text"], build_indexes(read_table(spark, tables_dir, "benchmark")))
    return docs.select("doc_id", F.explode(leaks).alias("leak")).select("doc_id", "leak.*")


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its group of near duplicates, and whether it is the one to keep."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"))


def linked_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding with the number of near duplicates under its label and their group."""
    return link_vectors(read_table(spark, tables_dir, "embeddings"))
