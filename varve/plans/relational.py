"""Common operational queries on loads, using Spark's joins, aggregations and set operations.

Each job is named after the operation it uses.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.layout import UNKNOWN_KEY
from varve.operators.ordered import OrderedGroups, GroupSum
from varve.operators.skew import spread_join
from varve.plans.inputs import ASSET_KEY, LINK_KEY, SITE_KEY, Inputs

_ADDRESS_COLUMNS = ("site_id", "street", "locality")


def join_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return asset rows from registered source systems, with their system key."""
    inputs = Inputs(spark, data_dir)
    registered = inputs["asset_extracts"].join(inputs["source_systems"], "system_code")
    return registered.select("row_id", *ASSET_KEY, "system_key")


def join_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site version with its staged name, or null if that name is missing or empty."""
    inputs = Inputs(spark, data_dir)
    versions = inputs["site_versions"].select("site_sk", "site_id")
    staged_names = inputs.staged_sites("site_name").filter("site_name != ''")
    return spread_join(versions, staged_names, SITE_KEY, "left")


def join_anti(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return asset rows with no match in the model extracts."""
    return _join_assets_to_models(Inputs(spark, data_dir), "left_anti")


def join_semi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return asset rows with at least one match in the model extracts."""
    return _join_assets_to_models(Inputs(spark, data_dir), "left_semi")


def _join_assets_to_models(inputs: Inputs, how: str) -> DataFrame:
    assets = inputs["asset_extracts"].select("row_id", *ASSET_KEY, "model_id")
    models = inputs["model_extracts"].select("model_id").distinct()
    return spread_join(assets, models, ["model_id"], how)


def join_theta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored site versions whose region differs from the staged region."""
    inputs = Inputs(spark, data_dir)
    versions = inputs["site_versions"].select("site_sk", "site_id", "region_code")
    staged = inputs.staged_sites("region_code").withColumnRenamed(
        "region_code", "staged_region"
    )
    return spread_join(
        versions, staged, SITE_KEY, "inner", F.expr("region_code != staged_region")
    )


def join_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posting rows per batch and add the overall total using a scalar subquery."""
    postings = Inputs(spark, data_dir)["posting_extracts"]
    batch_counts = postings.groupBy("batch_at").agg(F.count("*").alias("batch_rows"))
    return batch_counts.withColumn("total_rows", postings.agg(F.count("*")).scalar())


def agg_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the posting extracts."""
    return Inputs(spark, data_dir)["posting_extracts"].agg(
        F.count("*").alias("row_count")
    )


def agg_conditional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count current, replaced and deleted site versions by the session that wrote them."""
    sessions = Inputs(spark, data_dir)["site_versions"].groupBy("dw_session_no")
    return sessions.agg(
        F.count_if("dw_is_current").alias("current_rows"),
        F.expr("count_if(NOT dw_is_current AND NOT dw_is_deleted) AS replaced_rows"),
        F.count_if("dw_is_deleted").alias("deleted_rows"),
    )


def agg_count_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct asset keys in each batch of postings, including keys that contain nulls."""
    batches = Inputs(spark, data_dir)["posting_extracts"].groupBy("batch_at")
    return batches.agg(F.count_distinct(F.struct(*ASSET_KEY)).alias("assets"))


def agg_group_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest version number for each site."""
    sites = Inputs(spark, data_dir)["site_versions"].groupBy("site_id")
    return sites.agg(F.max("dw_version").alias("last_version"))


def agg_having(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate link keys and their total rows per batch."""
    link_counts = (
        Inputs(spark, data_dir)["link_extracts"].groupBy("batch_at", *LINK_KEY).count()
    )
    duplicates = link_counts.filter("count > 1").groupBy("batch_at")
    return duplicates.agg(
        F.count("*").alias("repeated_keys"), F.sum("count").alias("repeated_rows")
    )


def agg_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the site history's start date range and row count, excluding the unknown member."""
    sites = Inputs(spark, data_dir)["site_versions"].filter(
        F.col("site_sk") != UNKNOWN_KEY
    )
    return sites.agg(
        F.min("dw_start_date").alias("first_start"),
        F.max("dw_start_date").alias("last_start"),
        F.count("*").alias("total_rows"),
    )


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status rows with exact duplicates removed."""
    return Inputs(spark, data_dir)["status_extracts"].distinct()


def count_over_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site version with the total version count for its site."""
    versions = Inputs(spark, data_dir)["site_versions"].select("site_sk", "site_id")
    return OrderedGroups(versions, SITE_KEY, ["site_sk"]).scan(
        versions, versions=GroupSum(F.lit(1))
    )


def set_except(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged addresses that are not in the site's history. Nulls compare equal."""
    inputs = Inputs(spark, data_dir)
    return (
        inputs["site_stage"]
        .select(*_ADDRESS_COLUMNS)
        .distinct()
        .subtract(inputs["site_versions"].select(*_ADDRESS_COLUMNS).distinct())
    )


def set_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct stored and staged addresses of each site."""
    return set_union_all(spark, data_dir).distinct()


def set_union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stored and staged site addresses, including duplicates."""
    inputs = Inputs(spark, data_dir)
    stored, staged = (
        inputs[name].select(*_ADDRESS_COLUMNS)
        for name in ("site_versions", "site_stage")
    )
    return stored.unionByName(staged)
