"""Watch-offer operators: explode offer documents, attach providers, build ordered provider lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.operators.dedupe import keep_best, latest_fetch
from cinelake.schemas import OFFER_TYPES
from cinelake.sources.landed import offer_index, with_offer_document

# Base URL for provider logos and title images; sizes are appended per image kind.
IMAGE_BASE = "https://image.example.invalid/t/p/"
LOGO_PREFIX = IMAGE_BASE + "w45"

# Offer groups of the serving table and the offer types each one gathers.
OFFER_GROUPS: dict[str, tuple[str, ...]] = {"streaming": ("flatrate",), "rent_buy": ("rent", "buy")}


def good_offer_fetches(offer_docs: DataFrame, before=None, until_date=None) -> DataFrame:
    """Good offer fetches (body not yet parsed), optionally only those strictly before ``before`` or
    dated up to ``until_date``."""
    f = offer_index(offer_docs).where("good")
    if before is not None:
        f = f.where(F.col("fetched_at") < F.lit(before).cast("timestamp_ntz"))
    if until_date is not None:
        f = f.where(F.to_date("fetched_at") <= F.lit(until_date).cast("date"))
    return f


def listed_offers(fetches: DataFrame, region: str, keep: list[str]) -> DataFrame:
    """Every element that the documents list for ``region``, with the columns ``keep``; nameless providers are skipped.

    Types are ``flatrate``, ``rent`` and ``buy`` (other keys are ignored); ``pos`` is the place in the type's array.
    """
    r = F.try_element_at(F.col("doc.results"), F.lit(region))
    kinds = F.array(*[F.struct(F.lit(k).alias("provider_type"), r[k].alias("items")) for k in OFFER_TYPES])
    per_kind = fetches.select(*keep, F.explode(kinds).alias("kind"))
    items = per_kind.select(*keep, "kind.provider_type", F.posexplode(F.col("kind.items")).alias("pos", "item"))
    return items.where(F.length(F.col("item.provider_name")) > 0).select(
        *keep, "provider_type", "item.provider_id", "item.provider_name", "item.logo_path", "item.display_priority", "pos"
    )


def document_offers(fetches: DataFrame, region: str = "BR") -> DataFrame:
    """One row per (document, offer type, provider) of ``region``.

    A repeated ``(provider_type, provider_id)`` within one document keeps its first element.
    """
    rows = listed_offers(fetches, region, ["fetch_id", "media_type", "id", "fetched_at"]).withColumn("updated_date", F.to_date("fetched_at"))
    return keep_best(rows, ["media_type", "id", "fetch_id", "provider_type", "provider_id"], [F.col("pos").asc()])


def explode_offers(offer_docs: DataFrame, region: str = "BR", before=None, until_date=None) -> DataFrame:
    """Offer rows of each title's latest good fetch: one per (title, offer type, provider)."""
    latest = latest_fetch(good_offer_fetches(offer_docs, before=before, until_date=until_date))
    return document_offers(with_offer_document(latest), region).select(
        "media_type", "id", "provider_type", "provider_id", "provider_name", "updated_date", "fetch_id"
    )


def attach_providers(offer_rows: DataFrame, providers: DataFrame) -> DataFrame:
    """Offers joined to the provider reference on exact ``provider_name`` (per media type).

    Unknown providers drop. The join strategy is left to Spark: the provider list is broadcast while its
    measured size stays under the broadcast threshold, and shuffled otherwise.
    """
    ref = providers.select(
        "media_type",
        "provider_name",
        F.col("canonical_name"),
        F.col("display_priority").alias("ref_priority"),
        F.col("logo_path").alias("ref_logo_path"),
    )
    return offer_rows.join(ref, ["media_type", "provider_name"], "inner")


def provider_lists(offer_rows: DataFrame, providers: DataFrame, logo_prefix: str = LOGO_PREFIX) -> DataFrame:
    """Per ``(media_type, id, group)``: canonical names and logo URLs ordered by priority.

    Per canonical name and logo the priority is the minimum display priority (NULL as 999); entries
    sort by ``(priority, canonical_name, logo_url)``, so names and logos stay aligned. A canonical
    name with two logos appears twice.
    """
    joined = attach_providers(offer_rows, providers)
    group = F.lit(None).cast("string")
    for name, types in OFFER_GROUPS.items():
        group = F.when(F.col("provider_type").isin(*types), F.lit(name)).otherwise(group)
    entries = joined.select(
        "media_type",
        "id",
        group.alias("group"),
        "canonical_name",
        F.when(F.col("ref_logo_path").isNull(), F.lit("")).otherwise(F.concat(F.lit(logo_prefix), F.col("ref_logo_path"))).alias("logo_url"),
        F.coalesce(F.col("ref_priority"), F.lit(999)).alias("priority"),
    ).where(F.col("group").isNotNull())
    best = entries.groupBy("media_type", "id", "group", "canonical_name", "logo_url").agg(F.min("priority").alias("priority"))
    lists = best.groupBy("media_type", "id", "group").agg(
        F.array_sort(F.collect_list(F.struct("priority", "canonical_name", "logo_url"))).alias("entries")
    )
    return lists.select(
        "media_type",
        "id",
        "group",
        F.transform("entries", lambda e: e["canonical_name"]).alias("names"),
        F.transform("entries", lambda e: e["logo_url"]).alias("logos"),
    )
