"""Fingerprints, surrogate keys and master keys, and finding the records of one device."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.functions.hashing import (
    compatible_hash,
    to_compatible_strings,
    concat_with_trailing_separator,
)
from varve.functions.text import normalise_identifier, normalise_key
from varve.layout import UNKNOWN_KEY
from varve.loaders.registry import RegistryLoader
from varve.operators.graph import cluster_by_tokens
from varve.operators.master_keys import KeyDomain, unpivot_key_columns, with_master_key
from varve.operators.matching import LABEL_RULE, match_records
from varve.operators.rows import accepted
from varve.operators.skew import hot_keys, spread_join
from varve.operators.surrogate_keys import assign_keys_by_arrival
from varve.plans.inputs import (
    ASSET_KEY,
    Inputs,
    create_manual_context,
    create_warehouse,
)
from varve.sources.scratch import store

HASHED_POSTING_COLUMNS = (
    "posting_id",
    "asset_number",
    "posted_at",
    "cost_type",
    "quantity",
    "amount",
    "memo",
)
_MATCH_TEXT_FIELDS = ("asset_name", "serial_no", "installed_on", "purchase_price")
MATCH_FIELDS = (*_MATCH_TEXT_FIELDS, "model_id", "rated_kw", "site_id")


def row_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each raw posting's key string and row hash, matching those of a SQL warehouse."""
    postings = Inputs(spark, data_dir)["posting_extracts"]
    # Hash before deduplicating to keep long memos out of the shuffle.
    return postings.select(
        "row_id",
        concat_with_trailing_separator(
            to_compatible_strings(postings, ["system_code", "posting_id"])
        ).alias("key_text"),
        compatible_hash(to_compatible_strings(postings, HASHED_POSTING_COLUMNS)).alias(
            "dw_hash"
        ),
    ).distinct()


def assign_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each posting a deterministic surrogate key greater than those of earlier batches."""
    postings = Inputs(spark, data_dir)["posting_extracts"].filter(
        "posting_id IS NOT NULL"
    )
    keyed_postings = assign_keys_by_arrival(
        postings, ["posting_id"], "batch_at", "posting_sk"
    )
    return keyed_postings.withColumnRenamed("batch_at", "first_batch_at")


def unpivot_business_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each posting's three-column business key into one typed row per column."""
    inputs = Inputs(spark, data_dir)
    keys = ["posting_id", "asset_number", "posted_at"]
    domain = KeyDomain.find(inputs["key_domains"], "finance", "1", "PostingMK", keys)
    return unpivot_key_columns(
        inputs["posting_extracts"], domain, inputs["source_systems"]
    ).select(
        "bk_hash",
        "bk_column_name",
        "system_key",
        "domain_key",
        "mk_column_name",
        "bk_int",
        "bk_string",
        "bk_date_time",
    )


def allocate_master_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register new assets in a copy of the key registry and return every asset's master key."""
    inputs = Inputs(spark, data_dir)
    context = create_manual_context()
    registry = RegistryLoader(
        create_warehouse(spark), inputs.asset_domain(), inputs["source_systems"]
    )
    registry.inherit(inputs["key_registry"], context)
    is_new = F.col("asset_mk") > registry.table.latest().highest_key
    registry.run(inputs["asset_extracts"].select("row_id", *ASSET_KEY), context)
    assets = registry.attach(
        inputs["asset_extracts"].select(*ASSET_KEY).distinct(), "asset_mk"
    )
    return accepted(assets).select(
        *ASSET_KEY,
        "bk_hash",
        is_new.alias("is_new"),
        F.when(~is_new, F.col("asset_mk")).alias("known_mk"),
        "asset_mk",
    )


def resolve_master_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each raw posting's asset master key, returning -1 and a reason if unresolved."""
    inputs = Inputs(spark, data_dir)
    domain = inputs.asset_domain()
    postings = inputs["posting_extracts"].select("row_id", "posting_id", *ASSET_KEY)
    resolved = with_master_key(
        domain.screened(postings.distinct(), inputs["source_systems"]),
        domain.entries(inputs["key_registry"]),
        "asset_mk",
        hot_keys(domain.hashed(postings), ["bk_hash"]),
    )
    lookup_outcome = F.when(F.col("asset_mk") == UNKNOWN_KEY, "unregistered").otherwise(
        "found"
    )
    return resolved.select(
        "row_id",
        "posting_id",
        F.coalesce("dw_reject_reason", lookup_outcome).alias("outcome"),
        F.nvl2("dw_reject_reason", F.lit(UNKNOWN_KEY), "asset_mk").alias("asset_mk"),
    )


def cluster_master_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster assets into connected components linked by shared serial numbers or GUIDs."""
    identifiers = ("serial_no", "asset_guid")
    tokens = [
        F.concat(F.lit(f"{name}:"), normalise_identifier(name)) for name in identifiers
    ]
    assets = Inputs(spark, data_dir).latest_assets("row_id", *identifiers)
    node = F.col("row_id").alias("node")
    records = store(
        assets.select(*ASSET_KEY, node, F.array(*tokens).alias("tokens"))
    ).rows
    cluster_members = _with_cluster_summary(cluster_by_tokens(records), records)
    return records.join(cluster_members, "node", "left").selectExpr(
        *ASSET_KEY,
        "coalesce(lowest.system_code, system_code) AS lead_system",
        "coalesce(lowest.asset_number, asset_number) AS lead_number",
        "coalesce(cluster_size, 1) AS cluster_size",
        "coalesce(systems, 1) AS systems",
    )


def match_entities_across_systems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match records of the same device across source systems using rules learned from GUIDs.

    Returns one row per matched asset. Rows with the same lead asset should share a master key;
    ``matched_by`` and ``confidence`` describe the asset's strongest match within its cluster.
    """
    records = store(prepare_asset_records(Inputs(spark, data_dir))).rows
    matches = _with_cluster_summary(match_records(records, MATCH_FIELDS), records)
    return records.join(matches, "node").selectExpr(
        *ASSET_KEY,
        "lowest.system_code AS lead_system",
        "lowest.asset_number AS lead_number",
        "cluster_size",
        f"if(matched_by = '{LABEL_RULE}', 'asset_guid', matched_by) AS matched_by",
        "confidence",
    )


def prepare_asset_records(inputs: Inputs) -> DataFrame:
    """Normalise the latest asset records and label them by GUID for ``match_records``."""
    return inputs.latest_assets("row_id", "asset_guid", *MATCH_FIELDS).select(
        *ASSET_KEY,
        F.col("row_id").alias("node"),
        normalise_key("system_code").alias("system"),
        normalise_identifier("asset_guid").alias("label"),
        *[normalise_identifier(name).alias(name) for name in _MATCH_TEXT_FIELDS],
        F.nullif("model_id", F.lit(UNKNOWN_KEY)).alias("model_id"),
        F.round("rated_kw", 2).alias("rated_kw"),
        "site_id",
    )


def _with_cluster_summary(members: DataFrame, records: DataFrame) -> DataFrame:
    """Add each cluster's minimum asset key (``lowest``), size and system count to its members."""
    assets = members.join(records, "node")
    clusters = assets.groupBy("lead").agg(
        F.min(F.struct(*ASSET_KEY)).alias("lowest"),
        F.count("*").alias("cluster_size"),
        F.count_distinct("system_code").alias("systems"),
    )
    return spread_join(members, clusters, ["lead"])
