"""Reports that join postings and assets to point-in-time dimension history."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.functions.times import (
    to_local_time,
    format_timestamp_millis,
    month_start,
    format_timestamp_seconds,
    diff_in_seconds,
)
from varve.layout import UNKNOWN_KEY
from varve.loaders.presets import loader_for
from varve.operators.batches import deduplicate_per_batch, build_scd2_history
from varve.operators.graph import shortest_paths
from varve.operators.rollup import roll_up_descendants
from varve.operators.rows import get_latest_per_key
from varve.operators.skew import hot_keys
from varve.operators.temporal_joins import Timeline, join_overlapping
from varve.operators.unknown_member import UNKNOWN_CODE
from varve.plans.inputs import (
    ASSET_KEY,
    LANDING_ORDER,
    LINK_KEY,
    SITE_KEY,
    Inputs,
    create_warehouse,
    region_or_unknown,
)

WAREHOUSE_TIME_ZONE = "Pacific/Auckland"


def cost_aggregates() -> list[Column]:
    """Return the aggregates shared by the cost reports: posting count and exact total amount."""
    amount = F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(24,2)")
    return [F.count("*").alias("postings"), amount.alias("amount")]


def local_time_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate cost by local date and UTC offset, so a DST transition date has two rows."""
    postings = Inputs(spark, data_dir).latest_postings("posted_at", "amount")
    local_postings = postings.dropna(subset="posted_at").withColumn(
        "local_at", to_local_time("posted_at", WAREHOUSE_TIME_ZONE)
    )
    offset = (diff_in_seconds("posted_at", "local_at") / 60).cast("int")
    return local_postings.groupBy(
        F.col("local_at").cast("date").alias("local_date"),
        offset.alias("utc_offset_minutes"),
    ).agg(
        *cost_aggregates(),
        format_timestamp_millis(F.min("local_at")).alias("first_local"),
        format_timestamp_millis(F.max("local_at")).alias("last_local"),
    )


def _join_postings_to_sites(inputs: Inputs, *site_cols: str) -> DataFrame:
    sites = Timeline(inputs.real_site_versions(), SITE_KEY, "site_sk", site_cols)
    postings = inputs.latest_postings("site_id", "posted_at", "amount")
    return sites.look_up(
        postings, "posted_at", hot_keys(inputs["posting_extracts"], SITE_KEY)
    )


def join_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each posting with the site version in force when it arose, or with the unknown member."""
    postings = _join_postings_to_sites(
        Inputs(spark, data_dir), "site_sk", "dw_version", "region_code"
    )
    region = F.nvl2("site_sk", "region_code", F.lit(UNKNOWN_CODE))
    unknown_defaults = {"site_sk": UNKNOWN_KEY, "dw_version": 1}
    return (
        postings.withColumn("region_code", region)
        .fillna(unknown_defaults)
        .drop("site_id")
    )


def cost_as_was_as_is(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate cost by each site's region at posting time (as-was) and current region (as-is)."""
    inputs = Inputs(spark, data_dir)
    postings = _join_postings_to_sites(inputs, "region_code").withColumnRenamed(
        "region_code", "region_then"
    )
    by_site = postings.groupBy("site_id", region_or_unknown("region_then")).agg(
        *cost_aggregates()
    )
    current_sites = (
        inputs.real_site_versions()
        .filter("dw_is_current")
        .withColumnRenamed("region_code", "region_now")
    )
    return (
        by_site.join(
            get_latest_per_key(current_sites, SITE_KEY, ["site_sk"], ["region_now"]),
            "site_id",
            "left",
        )
        .groupBy("region_then", region_or_unknown("region_now"))
        .agg(
            F.sum("postings").alias("postings"),
            F.sum("amount").cast("decimal(24,2)").alias("amount"),
            F.count("site_id").alias("sites"),
        )
    )


def cost_by_model_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly cost by each asset's model at posting time, using -1 for unknown models.

    The asset dimension is first backfilled from all batches in one pass, validated and published.
    """
    inputs = Inputs(spark, data_dir)
    asset_loader = loader_for(
        "domain_history",
        create_warehouse(spark),
        "domain.asset",
        columns="system_code string, asset_number string, model_id bigint",
        keys=ASSET_KEY,
        surrogate_key="asset_sk",
        newest_by=LANDING_ORDER,
    )
    asset_loader.backfill(inputs["asset_extracts"], inputs.series())
    models = Timeline(asset_loader.read(), ASSET_KEY, "asset_sk", ["model_id"])
    postings = inputs.latest_postings(*ASSET_KEY, "posted_at", "amount").dropna(
        subset="posted_at"
    )
    joined = models.look_up(
        postings, "posted_at", hot_keys(inputs["posting_extracts"], ASSET_KEY)
    )
    month = month_start("posted_at").alias("posted_month")
    return (
        joined.fillna({"model_id": UNKNOWN_KEY})
        .groupBy(month, "model_id")
        .agg(*cost_aggregates())
    )


def join_two_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a mart dimension by intersecting the validity periods of asset and site versions."""
    inputs = Inputs(spark, data_dir)
    deduplicated = deduplicate_per_batch(
        inputs["asset_extracts"], ASSET_KEY, LANDING_ORDER, SITE_KEY
    )
    assets = build_scd2_history(
        deduplicated, ASSET_KEY, SITE_KEY, inputs.series()
    ).selectExpr(
        *ASSET_KEY,
        "site_id",
        "dw_version AS asset_version",
        "dw_start_date AS asset_from",
        "dw_end_date AS asset_to",
    )
    periods = join_overlapping(
        assets,
        inputs.real_site_versions(),
        SITE_KEY,
        ("asset_from", "asset_to"),
        ("dw_start_date", "dw_end_date"),
        hot=hot_keys(inputs["asset_extracts"], SITE_KEY),
    )
    return periods.select(
        *ASSET_KEY,
        "asset_version",
        "site_sk",
        "site_id",
        "region_code",
        format_timestamp_seconds(F.greatest("asset_from", "dw_start_date")).alias(
            "valid_from"
        ),
        format_timestamp_seconds(F.least("asset_to", "dw_end_date")).alias("valid_to"),
    )


def _get_live_links(inputs: Inputs) -> DataFrame:
    """Return parent-to-child edges from the latest full snapshot and subsequent batches."""
    links = inputs["link_extracts"].filter(
        inputs.series().since_last_snapshot().holds()
    )
    return links.dropna(subset=LINK_KEY).selectExpr(
        "struct(system_code, parent_number AS asset_number) AS source",
        "struct(system_code, child_number AS asset_number) AS target",
    )


def link_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the asset hierarchy's bridge table of ancestor-descendant pairs and their distance."""
    return shortest_paths(_get_live_links(Inputs(spark, data_dir))).selectExpr(
        "source.system_code",
        "source.asset_number AS ancestor_number",
        "target.asset_number AS descendant_number",
        "distance AS depth",
    )


def rollup_cost_over_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each parent asset's direct and rolled-up cost, counting each descendant once."""
    inputs = Inputs(spark, data_dir)
    direct_costs = (
        inputs.latest_postings(*ASSET_KEY, "amount")
        .groupBy(F.struct(*ASSET_KEY).alias("node"))
        .agg(F.sum("amount").alias("amount"))
    )
    totals = roll_up_descendants(_get_live_links(inputs), direct_costs)
    return totals.select("node.*", "descendants", "own_amount", "total_amount")
