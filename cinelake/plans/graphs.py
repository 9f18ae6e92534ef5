"""Catalog analytics over related-title graphs, overview similarity and language models."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.operators import graph, langid, similarity
from cinelake.plans.lake import Lake


# DuckDB SQL over the landed tables stating the connected components: every node's reachable set is
# closed recursively and its smallest id is the component.
RELATED_TITLE_COMPONENTS_SQL = """
WITH RECURSIVE latest AS (
    SELECT media_type, id, body FROM title_docs
    WHERE status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
      AND length(CASE WHEN media_type = 'tv' THEN body->>'$.first_air_date' ELSE body->>'$.release_date' END) > 0
    QUALIFY row_number() OVER (PARTITION BY media_type, id ORDER BY CAST(fetched_at AS DATE) DESC, fetched_at DESC, fetch_id DESC) = 1
), raw AS (
    SELECT l.media_type, l.id AS src, CAST(x.value->>'id' AS BIGINT) AS dst FROM latest l, json_each(l.body, '$.recommendations.results') x
    UNION ALL
    SELECT l.media_type, l.id, CAST(x.value->>'id' AS BIGINT) FROM latest l, json_each(l.body, '$.similar.results') x
), edges AS (
    SELECT DISTINCT r.media_type, r.src, r.dst FROM raw r JOIN latest n ON n.media_type = r.media_type AND n.id = r.dst
    WHERE r.dst IS NOT NULL AND r.src <> r.dst
), und AS (SELECT media_type, src, dst FROM edges UNION SELECT media_type, dst, src FROM edges),
reach(media_type, id, label) AS (
    SELECT media_type, id, id FROM latest
    UNION
    SELECT u.media_type, u.dst, r.label FROM reach r JOIN und u ON u.media_type = r.media_type AND u.src = r.id
), comp AS (SELECT media_type, id, min(label) AS component FROM reach GROUP BY media_type, id)
SELECT media_type, id, component, count(*) OVER (PARTITION BY media_type, component) AS size FROM comp
"""


def _nodes(lake: Lake) -> DataFrame:
    return lake.latest_details.select("media_type", "id")


def _edges(lake: Lake, fields: tuple[str, ...]) -> DataFrame:
    arrays = [F.transform(F.coalesce(F.col(f"doc.{f}.results"), F.array()), lambda e: e["id"]) for f in fields]
    ids = F.concat(*arrays) if len(arrays) > 1 else arrays[0]
    e = lake.latest_details.select("media_type", F.col("id").alias("src"), F.explode(ids).alias("dst")).where(F.col("dst").isNotNull())
    nodes = _nodes(lake).select("media_type", F.col("id").alias("dst"))
    return e.join(nodes, ["media_type", "dst"], "left_semi")


def related_title_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected clusters of the undirected recommended/similar graph (component = smallest id)."""
    lake = Lake(spark, tables_dir)
    return graph.connected_components(_nodes(lake), _edges(lake, ("recommendations", "similar")))


def related_title_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank of titles on the directed recommendation graph, per media type."""
    lake = Lake(spark, tables_dir)
    return graph.pagerank(_nodes(lake), _edges(lake, ("recommendations",)))


def near_duplicate_overviews(spark: SparkSession, tables_dir: str, threshold: float = 0.8) -> DataFrame:
    """Pairs of distinct titles whose overviews are near copies (3-word shingle Jaccard)."""
    latest = Lake(spark, tables_dir).latest_details.select("media_type", "id", F.col("doc.overview").alias("overview"))
    pairs = similarity.near_duplicates(latest, ["media_type", "id"], "overview", threshold)
    return pairs.select("media_type_a", "id_a", "media_type_b", "id_b", "similarity")


_TRANSLATIONS = "struct<translations: struct<translations: array<struct<iso_639_1: string, data: struct<overview: string>>>>>"


def translation_texts(lake: Lake) -> DataFrame:
    """Language-tagged texts: every translation overview of good detail documents, with fetch_id.

    Only the translations are parsed from each document.
    """
    good = lake.detail_log.where("good")
    parsed = good.select("fetch_id", F.from_json("body", _TRANSLATIONS, {"mode": "PERMISSIVE"}).alias("doc"))
    entries = parsed.select("fetch_id", F.explode(F.coalesce(F.col("doc.translations.translations"), F.array())).alias("t"))
    return entries.select("fetch_id", F.col("t.data.overview").alias("text"), F.col("t.iso_639_1").alias("label")).where(
        (F.length(F.trim("text")) > 0) & F.col("label").isNotNull()
    )


def held_out(texts: DataFrame) -> F.Column:
    """A fifth of the texts, chosen by a hash of the fetch id."""
    return F.pmod(F.xxhash64("fetch_id"), F.lit(5)) == 0


def language_identifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train a character n-gram language model on translation texts and label every overview."""
    lake = Lake(spark, tables_dir)
    texts = translation_texts(lake).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = langid.train(texts.where(~held_out(texts)))
    finally:
        texts.unpersist()
    docs = lake.latest_details.select("media_type", "id", F.col("doc.overview").alias("text")).where(F.length("text") > 0)
    return langid.predict(model, docs).select("media_type", "id", "language", "confidence")
