"""Diagnostics for data quality checks: the keys, rows or batches that cause each one to fail."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.layout import UNKNOWN_KEY
from varve.loaders.inherited import LegacyHistoryLoader
from varve.operators.checks import flag_versions, count_rows_per_key
from varve.operators.rows import union_by_name
from varve.operators.unknown_member import has_reserved_key
from varve.plans.inputs import (
    EXTRACT_KEYS,
    SITE_SPEC,
    SITE_KEY,
    SITE_STAGE_EFFECTIVE_AT,
    Inputs,
    create_warehouse,
)
from varve.plans.quality import check_batches
from varve.plans.site_history import create_staging_context


def run_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a trial load of the staged sites and return the logged result of each check."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_warehouse(spark)
    loader = LegacyHistoryLoader(warehouse, SITE_SPEC, inputs["site_versions"])
    loader.run(inputs["site_stage"], create_staging_context())
    return warehouse.log.outcomes(SITE_SPEC.name).select(F.inline("checks"))


def check_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged sites whose staged and current row counts differ."""
    row_counts = _count_staged_site_rows(Inputs(spark, data_dir))
    return row_counts.filter("staged_rows != live_rows").select(
        "site_id", "staged_rows", "live_rows"
    )


def check_key_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate site IDs in the staging table."""
    row_counts = _count_staged_site_rows(Inputs(spark, data_dir))
    return row_counts.filter("site_id IS NOT NULL AND staged_rows > 1").select(
        "site_id", "staged_rows"
    )


def check_key_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each key column of each extract."""
    inputs = Inputs(spark, data_dir)
    return union_by_name(
        inputs[table_name]
        .agg(*[F.count_if(F.isnull(key)).alias(key) for key in keys])
        .withColumn("table_name", F.lit(table_name))
        .unpivot("table_name", list(keys), "key_column", "null_rows")
        for table_name, keys in EXTRACT_KEYS.items()
    )


def check_row_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each extract's batch row counts and whether they meet the batch type's limits."""
    batch_checks = check_batches(spark, data_dir)
    return batch_checks.select("table_name", "batch_at", "row_count", "within_limits")


def check_unknown_member(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return site rows whose surrogate or business key is -1; exactly one should have both."""
    is_unknown = F.col("site_sk") == UNKNOWN_KEY
    is_reserved = has_reserved_key(SITE_SPEC)
    sites = Inputs(spark, data_dir)["site_versions"].filter(is_unknown | is_reserved)
    return sites.select(
        "site_sk", "site_id", (is_unknown & is_reserved).alias("is_genuine")
    )


def check_single_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sites with more than one current row."""
    by_site = _get_failing_versions(Inputs(spark, data_dir), "double_current").groupBy(
        "site_id"
    )
    return by_site.agg(
        F.count_if("dw_is_current").alias("current_rows"),
        F.count("*").alias("versions"),
    )


def check_version_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate version numbers per site."""
    duplicates = _get_failing_versions(Inputs(spark, data_dir), "version_repeated")
    return duplicates.groupBy("site_id", "dw_version").agg(
        F.count("*").alias("stored_rows")
    )


def check_deleted_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sites with no current row and no version valid at the next load's effective time."""
    by_site = _get_failing_versions(Inputs(spark, data_dir), "deleted_key").groupBy(
        "site_id"
    )
    return by_site.agg(F.count("*").alias("versions"))


def _count_staged_site_rows(inputs: Inputs) -> DataFrame:
    current_sites = inputs["site_versions"].filter("dw_is_current")
    return count_rows_per_key(
        inputs["site_stage"], current_sites, SITE_KEY, "site_sk"
    ).filter("staged_rows > 0")


def _get_failing_versions(inputs: Inputs, flag_column: str) -> DataFrame:
    return flag_versions(
        inputs["site_versions"], SITE_KEY, "site_sk", SITE_STAGE_EFFECTIVE_AT
    ).filter(flag_column)
