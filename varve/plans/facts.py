"""Fact table jobs for cost postings: full refreshes, merges, versioning and dimension lookups."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.functions.times import date_key, instant, month_start
from varve.layout import UNKNOWN_KEY
from varve.loaders.presets import loader_for
from varve.operators.batches import (
    deduplicate_per_batch,
    add_validity_periods,
    compute_restatements,
)
from varve.operators.master_keys import with_master_key
from varve.operators.rows import get_latest_per_key, union_by_name
from varve.operators.skew import hot_keys, spread_join
from varve.operators.temporal_joins import Timeline
from varve.plans.dimensions import PAIR_COLUMN_NAMES
from varve.plans.feeds import Feed
from varve.plans.inputs import (
    ASSET_KEY,
    LANDING_ORDER,
    SITE_KEY,
    Inputs,
    first_delivery_order,
    create_manual_context,
    create_warehouse,
    format_report,
)
from varve.plans.staging import archive_extract
from varve.spec import RowLimits

POSTING_COLUMNS = """
    posting_id bigint, site_id bigint, posted_at timestamp_ntz, cost_type string,
    amount decimal(14,2)"""


def load_fact_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the fact table from each non-empty full snapshot; return the last two generations."""
    feed = Feed(spark, data_dir, "posting_extracts", snapshots_only=True)
    loader = feed.loader(
        "full_fact",
        "core.posting",
        columns=POSTING_COLUMNS,
        row_limits=RowLimits(lower=1),
    )
    feed.load(loader, keep_going=True)
    return union_by_name(
        df.select(
            F.lit(generation).alias("generation"), *loader.spec.names, "dw_session_no"
        )
        for generation, df in {
            "current": loader.read(),
            "previous": loader.previous(),
        }.items()
    )


def load_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge batches into the fact table, rejecting those with mismatched read and batch times."""
    return _load_incremental_fact(Feed(spark, data_dir, "posting_extracts"))


def load_fact_reload_unchanged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like ``load_fact``, but assign a new surrogate key and audit values to every incoming row."""
    return _load_incremental_fact(
        Feed(spark, data_dir, "posting_extracts", reload_unchanged=True)
    )


def _load_incremental_fact(feed: Feed) -> DataFrame:
    loader = feed.loader(
        "fact", "mart.posting", columns=POSTING_COLUMNS, surrogate_key="posting_key"
    )
    feed.load(loader, keep_going=True)
    return loader.read().select(*loader.spec.names, "dw_is_deleted", "dw_session_no")


def load_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load active postings into a current table, moving superseded or deleted rows to history."""
    feed = Feed(spark, data_dir, "posting_extracts")
    loader = feed.loader(
        "transactions",
        "domain.posting",
        columns="""
            posting_id bigint, site_id bigint, posted_at timestamp_ntz, amount decimal(14,2),
            quantity double""",
        surrogate_key="posting_sk",
    )
    feed.load(loader)
    return format_report(
        loader.pair().stacked(), *loader.spec.names, *PAIR_COLUMN_NAMES
    )


def archive_to_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each archived batch through a staging table into the fact table, and reconcile it.

    Returns the file, staged and active fact row counts and the total active amount per batch.
    """
    feed = Feed(spark, data_dir, "posting_extracts", read_at=None)
    archive = archive_extract(feed.inputs, feed.extract)
    stage_loader = feed.loader("stage", "stage.posting", columns=POSTING_COLUMNS)
    fact_loader = feed.loader(
        "fact",
        "mart.posting",
        columns=POSTING_COLUMNS,
        surrogate_key="posting_key",
        newest_by=(),
        control_totals=["amount"],
        sources=[stage_loader.spec.name],
    )
    archived_days = set(archive.days())
    for context in feed.series:
        # A day whose batches were all empty has no partition in the archive.
        daily_df = archive.restore(
            {context.effective_at.date()} & archived_days, "archive_date"
        )
        stage_loader.run(
            daily_df.filter(F.col("batch_at") == instant(context.effective_at)), context
        )
        fact_loader.run(partial(stage_loader.read_for, context), context)

    stage_metrics = feed.warehouse.log.outcomes(stage_loader.spec.name).selectExpr(
        "effective_at AS batch_at",
        "counts.rows_accepted + counts.rows_rejected AS rows_in_file",
        "counts.rows_read AS rows_staged",
    )
    fact_metrics = feed.warehouse.log.outcomes(fact_loader.spec.name).selectExpr(
        "effective_at AS batch_at",
        "bigint(totals.live_rows) AS live_rows",
        "CAST(totals.live_amount AS decimal(24,2)) AS live_amount",
    )
    return stage_metrics.join(fact_metrics, "batch_at")


def build_star_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a posting fact table with date, system, asset and site version dimension keys.

    Unmatched keys default to -1, so no posting is dropped.
    """
    inputs = Inputs(spark, data_dir)
    domain = inputs.asset_domain()
    extract = inputs["posting_extracts"]
    postings = inputs.latest_postings(*ASSET_KEY, "site_id", "posted_at", "amount")
    with_system = postings.join(inputs["source_systems"], "system_code", "left")
    with_asset = with_master_key(
        domain.hashed(with_system),
        domain.entries(inputs["key_registry"]),
        "asset_mk",
        hot_keys(domain.hashed(extract), ["bk_hash"]),
    )
    site_timeline = Timeline(
        inputs.real_site_versions(), SITE_KEY, "site_sk", ["site_sk"]
    )
    with_site = site_timeline.look_up(
        with_asset, "posted_at", hot_keys(extract, SITE_KEY)
    )
    fact_df = with_site.withColumn("date_key", date_key("posted_at"))

    loader = loader_for(
        "full_fact",
        create_warehouse(spark),
        "mart.posting",
        columns="""
            posting_id bigint, date_key int, system_key bigint, asset_mk bigint, site_sk bigint,
            amount decimal(14,2)""",
        keys=["posting_id"],
        sources=["posting_extracts", "site_versions", "key_registry", "source_systems"],
    )
    loader.run(
        fact_df.fillna(UNKNOWN_KEY, ["date_key", "system_key", "site_sk"]),
        create_manual_context(),
    )
    return loader.read().select(*loader.spec.names)


def rekey_late_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return postings with a late-arriving or missing asset, with any resolution time and model."""
    inputs = Inputs(spark, data_dir)
    postings = inputs.first_postings(*ASSET_KEY, "batch_at").dropna(subset=ASSET_KEY)
    assets = inputs["asset_extracts"].withColumn("resolved_at", F.col("batch_at"))
    first_seen_assets = get_latest_per_key(
        assets, ASSET_KEY, first_delivery_order(), ["resolved_at", "model_id"]
    )
    skewed_keys = hot_keys(inputs["posting_extracts"], ASSET_KEY)
    return (
        spread_join(postings, first_seen_assets, ASSET_KEY, hot=skewed_keys)
        .filter("resolved_at IS NULL OR resolved_at > batch_at")
        .selectExpr(
            "posting_id",
            *ASSET_KEY,
            "batch_at AS parked_at",
            "resolved_at",
            f"if(resolved_at IS NULL, {UNKNOWN_KEY}, model_id) AS model_id",
        )
    )


def fact_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-batch changes to monthly totals from late, corrected and deleted postings."""
    inputs = Inputs(spark, data_dir)
    keys = ["posting_id"]
    deduplicated = deduplicate_per_batch(
        inputs["posting_extracts"], keys, LANDING_ORDER, ["posted_at", "amount"]
    )
    periods = add_validity_periods(deduplicated, keys, inputs.series()).filter(
        "posted_at IS NOT NULL"
    )
    with_month = periods.withColumn("posted_month", month_start("posted_at"))
    return compute_restatements(with_month, "posted_month", "amount").selectExpr(
        "batch_at",
        "posted_month",
        "rows_total AS postings",
        "CAST(amount_total AS decimal(24,2)) AS amount",
        "rows_change AS postings_change",
        "CAST(amount_change AS decimal(25,2)) AS amount_change",
    )
