"""Batch loads for dimension and relationship tables. Each job returns its target table.

Every job rejects rows with a null key column and deduplicates each batch by key, keeping the last
ingested row.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.functions.text import normalise_key
from varve.layout import DAILY_COLUMN_MAPPING, UNKNOWN_KEY, VALIDITY_COLUMN_NAMES
from varve.loaders.history import HistoryLoader
from varve.loaders.series import landed_batches
from varve.operators.rows import with_reject_reason, union_by_name
from varve.plans.feeds import Feed
from varve.plans.inputs import ASSET_KEY, format_report

ASSET_COLUMNS = "system_code string, asset_number string"
LINK_KEY_COLUMNS = "system_code string, parent_number string, child_number string"
LINK_COLUMNS = (
    f"{LINK_KEY_COLUMNS}, link_role string, share_pct decimal(5,2), load_factor double"
)
ASSET_MASTER_KEY = {
    "column": "asset_mk",
    "domain": "asset",
    "version": "2",
    "name": "AssetMK",
    "keys": ["asset_number"],
}
MODEL_MASTER_KEY = {
    "column": "model_mk",
    "domain": "catalog",
    "version": "1",
    "name": "ModelMK",
    "keys": ["model_id"],
}

_DAILY_COLUMN_NAMES = tuple(DAILY_COLUMN_MAPPING.values())
PAIR_COLUMN_NAMES = (
    "stored_in",
    "dw_version",
    "dw_start_date",
    "dw_end_date",
    "dw_is_deleted",
    "dw_is_last_version",
)


def load_scd1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load asset snapshots as SCD Type 1: overwrite changes and soft-delete missing assets."""
    feed = Feed(spark, data_dir, "asset_extracts", snapshots_only=True)
    loader = feed.loader(
        "type1",
        "core.asset",
        columns=f"""
            {ASSET_COLUMNS}, asset_name string, model_id bigint, site_id bigint,
            serial_no string""",
        surrogate_key="asset_key",
    )
    feed.load(loader)
    return loader.read().select(*loader.spec.names, "row_change_type", "dw_session_no")


def load_dim_static(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a static model dimension once, and count the later batch failures per new model."""
    feed = Feed(spark, data_dir, "model_extracts")
    loader = feed.loader(
        "static_dimension",
        "mart.model",
        columns="model_id bigint, model_name string, category string, list_price decimal(12,2)",
    )
    feed.load(loader, keep_going=True)
    result_dfs = [
        loader.read().selectExpr(
            "model_id", "true AS is_stored", *loader.spec.values, "0L AS failed_batches"
        )
    ]
    if (rejects := loader.rejects()) is not None:
        unmatched_by_model = rejects.filter("dw_reject_reason = 'not_stored'").groupBy(
            "model_id"
        )
        failures = unmatched_by_model.agg(
            F.count_distinct("dw_session_no").alias("failed_batches")
        )
        result_dfs.append(failures.withColumn("is_stored", F.lit(False)))
    return union_by_name(result_dfs)


def load_scd2_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load asset snapshots as daily SCD Type 2; deleted rows expire on the load date."""
    feed = Feed(spark, data_dir, "asset_extracts", snapshots_only=True)
    loader = feed.loader(
        "daily_history",
        "core.asset",
        columns=f"{ASSET_COLUMNS}, asset_name string, site_id bigint, rated_kw double",
        surrogate_key="asset_key",
    )
    feed.load(loader)
    return format_report(loader.read(), *loader.spec.names, *_DAILY_COLUMN_NAMES)


def load_dim_scd2_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load models as daily SCD Type 2; deleted rows expire one second before the load date."""
    feed = Feed(spark, data_dir, "model_extracts", snapshots_only=True)
    loader = feed.loader(
        "daily_dimension",
        "mart.model",
        columns="""
            model_id bigint, model_name string, unit_code varchar(3), list_price decimal(12,2)""",
        surrogate_key="dim_key",
    )
    feed.load(loader)
    return format_report(loader.read(), *loader.spec.names, *_DAILY_COLUMN_NAMES)


def load_scd2_child(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load statuses as SCD Type 2, keyed by parent asset version so a site change re-keys them.

    Each snapshot loads the assets and then the statuses. A status whose asset is not in the same
    snapshot is rejected as an orphan.
    """
    feed = Feed(spark, data_dir, "asset_extracts", snapshots_only=True)
    asset_loader = feed.loader(
        "daily_dimension",
        "core.asset",
        columns=f"{ASSET_COLUMNS}, site_id bigint",
        surrogate_key="asset_key",
    )
    status_loader = feed.loader(
        "daily_dimension",
        "core.status",
        columns=f"""
            asset_key bigint, {ASSET_COLUMNS}, asset_version int, status_code string,
            status_attribute string""",
        keys=["asset_key", "status_code"],
        surrogate_key="status_key",
        sources=["status_extracts"],
        parent={
            "table": asset_loader.spec.name,
            "surrogate_key": "asset_key",
            "copied": {"scd_version": "asset_version"},
        },
    )
    status_extract = feed.inputs["status_extracts"]
    with (
        landed_batches(feed.rows, feed.series, asset_loader.spec) as asset_batches,
        landed_batches(
            status_extract, feed.series, status_loader.spec
        ) as status_batches,
    ):
        for asset_batch, status_batch in zip(asset_batches, status_batches):
            asset_loader.run(*asset_batch)
            status_loader.run(*status_batch)
    known_statuses = status_loader.read().filter(F.col("status_key") != UNKNOWN_KEY)
    return format_report(
        known_statuses,
        *ASSET_KEY,
        "asset_version",
        "status_code",
        "status_attribute",
        *_DAILY_COLUMN_NAMES,
    )


def load_store_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw assets as SCD Type 2, with ratings truncated to integers and no unknown member."""
    feed = Feed(spark, data_dir, "asset_extracts")
    loader = feed.loader(
        "store_history",
        "store.asset",
        columns=f"""
            {ASSET_COLUMNS}, asset_name string, serial_no string, installed_on string,
            notes string, rated_kw double""",
        surrogate_key="asset_key",
    )
    feed.load(loader)
    return format_report(loader.read(), *loader.spec.names, *VALIDITY_COLUMN_NAMES)


def load_domain_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the assets' history over all batches, with deletes, returns and an unknown member."""
    feed = Feed(spark, data_dir, "asset_extracts")
    loader = _create_domain_asset_loader(feed)
    feed.load(loader)
    return format_report(loader.read(), *loader.spec.names, *VALIDITY_COLUMN_NAMES)


def backfill_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the ``load_domain_scd2`` table from all batches in a single pass.

    Use this to initialise a new dimension from years of archived extracts.
    """
    feed = Feed(spark, data_dir, "asset_extracts")
    loader = _create_domain_asset_loader(feed)
    loader.backfill(feed.rows, feed.series)
    return format_report(loader.read(), *loader.spec.names, *VALIDITY_COLUMN_NAMES)


def _create_domain_asset_loader(feed: Feed) -> HistoryLoader:
    return feed.loader(
        "domain_history",
        "domain.asset",
        columns=f"""
            {ASSET_COLUMNS}, asset_name string, model_id bigint, site_id bigint, rated_kw double""",
        surrogate_key="asset_sk",
    )


def load_link_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load parent-child asset relationships into a single SCD Type 2 table."""
    feed = Feed(spark, data_dir, "link_extracts")
    loader = feed.loader(
        "domain_history", "domain.link", columns=LINK_COLUMNS, surrogate_key="link_sk"
    )
    feed.load(loader)
    return format_report(loader.read(), *loader.spec.names, *VALIDITY_COLUMN_NAMES)


def load_domain_scd2_mk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load assets as SCD Type 2 by master key, so that a renumbered asset retains its history."""
    feed = Feed(spark, data_dir, "asset_extracts")
    loader = feed.loader(
        "domain_history",
        "domain.asset",
        columns=f"asset_mk bigint, {ASSET_COLUMNS}, asset_name string, rated_kw double",
        keys=["asset_mk"],
        surrogate_key="asset_sk",
        master_key=ASSET_MASTER_KEY,
    )
    feed.import_master_keys(ASSET_MASTER_KEY)
    feed.load(loader)
    return format_report(
        loader.read(), *loader.spec.declared.names, *VALIDITY_COLUMN_NAMES
    )


def load_dim_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a mart's models as SCD Type 2, replacing the upstream unknown member with its own."""
    feed = Feed(spark, data_dir, "model_extracts")
    loader = feed.loader(
        "mart_dimension",
        "mart.model",
        columns="""
            model_id bigint, model_name string, category string, unit_code varchar(3),
            list_price decimal(12,2), weight_kg double""",
        surrogate_key="dim_key",
    )
    feed.load(loader)
    return format_report(loader.read(), *loader.spec.names, *VALIDITY_COLUMN_NAMES)


def load_dim_scd2_external_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep a mart's model dimension under the surrogate keys and unknown row of its source."""
    feed = Feed(spark, data_dir, "model_extracts")
    loader = feed.loader(
        "keyed_dimension",
        "mart.model",
        columns="""
            model_key bigint, model_id bigint, model_name string, category string,
            list_price decimal(12,2)""",
        cluster_by=["model_key"],
    )
    feed.load(loader)
    return format_report(loader.read(), *loader.spec.names, *VALIDITY_COLUMN_NAMES)


def load_scd2_loose_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load assets as SCD Type 2, ignoring case and trailing spaces when matching keys.

    Each version retains the raw key of the row that created it. A difference in key formatting
    alone does not create a new version.
    """
    feed = Feed(spark, data_dir, "asset_extracts")
    loader = feed.loader(
        "store_history",
        "store.asset",
        columns=f"""
            match_system string, match_number string, {ASSET_COLUMNS}, model_id bigint,
            site_id bigint""",
        keys=["match_system", "match_number"],
        untracked=ASSET_KEY,
    )
    normalised_keys = {
        "match_system": normalise_key("system_code"),
        "match_number": normalise_key("asset_number"),
    }
    feed.load(loader, feed.rows.withColumns(normalised_keys))
    return format_report(loader.read(), *loader.spec.names, *VALIDITY_COLUMN_NAMES)


def load_master_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load current assets by master key, moving superseded and deleted rows to a history table.

    The ``asset_as_of`` view supports point-in-time queries across both tables.
    """
    feed = Feed(spark, data_dir, "asset_extracts")
    loader = feed.loader(
        "master_pair",
        "domain.asset",
        columns=f"asset_mk bigint, {ASSET_COLUMNS}, site_id bigint, rated_kw double",
        keys=["asset_mk"],
        surrogate_key="asset_sk",
        master_key=ASSET_MASTER_KEY,
    )
    feed.import_master_keys(ASSET_MASTER_KEY)
    feed.load(loader)
    loader.create_view("asset_as_of")
    return format_report(
        loader.pair().stacked(), *loader.spec.declared.names, *PAIR_COLUMN_NAMES
    )


def load_reference_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load models by master key into current and history tables, without rounding weights.

    The ``model_as_of`` view supports point-in-time queries across both tables.
    """
    feed = Feed(spark, data_dir, "model_extracts")
    loader = feed.loader(
        "lookup_pair",
        "domain.model",
        columns="""
            model_mk bigint, system_code string, model_id bigint, list_price decimal(12,2),
            weight_kg double""",
        keys=["model_mk"],
        surrogate_key="model_sk",
        master_key=MODEL_MASTER_KEY,
    )
    feed.import_master_keys(MODEL_MASTER_KEY)
    feed.load(
        loader,
        with_reject_reason(feed.rows, reserved_key=F.col("model_id") == UNKNOWN_KEY),
    )
    loader.create_view("model_as_of")
    return format_report(
        loader.pair().stacked(), *loader.spec.declared.names, *PAIR_COLUMN_NAMES
    )


def load_link_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load active links into a current table, moving superseded or deleted rows to a history table.

    The ``link_as_of`` view supports point-in-time queries across both tables.
    """
    feed = Feed(spark, data_dir, "link_extracts")
    loader = feed.loader(
        "lookup_pair", "domain.link", columns=LINK_COLUMNS, surrogate_key="link_sk"
    )
    feed.load(loader)
    loader.create_view("link_as_of")
    return format_report(
        loader.pair().stacked(), *loader.spec.names, *PAIR_COLUMN_NAMES
    )
