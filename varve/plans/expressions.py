"""Row-level expressions used by source queries and loads, with one job per function category.

The jobs show the Spark equivalents where SQL databases behave differently: null handling,
rounding, time zones and JSON validation.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType

from varve.functions.documents import parse_json_object, get_json_string, set_json_field
from varve.functions.hashing import business_key_hash, to_compatible_strings
from varve.functions.text import parse_strictly
from varve.functions.times import (
    to_local_time,
    format_timestamp_millis,
    subtract_one_second,
    diff_in_seconds,
)
from varve.layout import SEPARATOR, UNKNOWN_KEY
from varve.operators.log_reports import get_entries_by_type
from varve.plans.costs import WAREHOUSE_TIME_ZONE
from varve.plans.inputs import ASSET_KEY, Inputs


def fn_concat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate staged address fields with and without a separator, skipping nulls."""
    return Inputs(spark, data_dir)["site_stage"].select(
        "row_id",
        F.concat_ws(SEPARATOR, "street", "locality").alias("separated"),
        F.concat_ws("", "street", "locality").alias("joined"),
    )


def fn_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite each check message as a warning and add a banner with its table name."""
    checks = get_entries_by_type(
        Inputs(spark, data_dir)["load_log"], "check", "object_code", "message"
    )
    return checks.select(
        "entry_id",
        F.concat(F.repeat(F.lit("-"), 20), F.lit(" "), "object_code").alias("banner"),
        F.replace("message", F.lit("TEST FAILED"), F.lit("WARNING")).alias("warning"),
    )


def fn_sha256(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the key registry's business key hash for each distinct asset key without nulls."""
    assets = (
        Inputs(spark, data_dir)["asset_extracts"].select(*ASSET_KEY).dropna().distinct()
    )
    return assets.withColumn(
        "bk_hash", business_key_hash(to_compatible_strings(assets, ASSET_KEY))
    )


def fn_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse asset date and price strings (null if invalid), and cast the model ID to a string."""
    return Inputs(spark, data_dir)["asset_extracts"].select(
        "row_id",
        parse_strictly(F.trim("installed_on"), DateType()).alias("installed_on"),
        parse_strictly(F.trim("purchase_price"), DecimalType(12, 2)).alias(
            "purchase_price"
        ),
        F.col("model_id").cast("string").alias("model_text"),
    )


def fn_date_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each posting timestamp for use in row hashes and archive paths."""
    postings = Inputs(spark, data_dir)["posting_extracts"]
    return postings.withColumn(
        "moment_text", format_timestamp_millis("posted_at")
    ).selectExpr(
        "row_id",
        "moment_text",
        "left(moment_text, 10) AS date_text",
        "translate(right(moment_text, 12), '.', ':') AS time_text",
        "translate(left(moment_text, 10), '-', '/') AS folder",
    )


def fn_date_add(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the previous version's expected end and the lookback start for each site version."""
    return Inputs(spark, data_dir)["site_versions"].select(
        "site_sk",
        subtract_one_second("dw_start_date").alias("previous_end"),
        F.expr("dw_start_date - INTERVAL 3 DAYS AS look_back_from"),
    )


def fn_date_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the second boundaries crossed between each posting time and its batch time."""
    postings = Inputs(spark, data_dir)["posting_extracts"]
    return postings.select(
        "row_id", diff_in_seconds("posted_at", "batch_at").alias("lag_seconds")
    )


def fn_local_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each log timestamp to the warehouse time zone."""
    log = Inputs(spark, data_dir)["load_log"]
    return log.select(
        "entry_id", to_local_time("logged_at", WAREHOUSE_TIME_ZONE).alias("local_at")
    )


def fn_null_handling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map null site IDs to -1 and model ID -1 to null, and coalesce each asset's identifiers."""
    return Inputs(spark, data_dir)["asset_extracts"].selectExpr(
        "row_id",
        f"ifnull(site_id, {UNKNOWN_KEY}) AS site_key",
        f"nullif(model_id, {UNKNOWN_KEY}) AS known_model",
        "coalesce(asset_guid, nullif(serial_no, ''), asset_number) AS identifier",
    )


def fn_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a state label and a Y/N current flag for each site version."""
    return Inputs(spark, data_dir)["site_versions"].selectExpr(
        "site_sk",
        """CASE WHEN dw_is_current THEN 'Current' WHEN dw_is_deleted THEN 'Deleted'
                ELSE 'Replaced' END AS state""",
        "CASE dw_is_current WHEN true THEN 'Y' ELSE 'N' END AS current_flag",
    )


def fn_math(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each site row's next version, absolute area, and XOR of current and deleted flags."""
    return Inputs(spark, data_dir)["site_versions"].selectExpr(
        "site_sk",
        "dw_version + 1L AS next_version",
        "abs(area_m2) AS area_m2",
        "int(dw_is_current) ^ int(dw_is_deleted) AS one_flag",
    )


def fn_json_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the load type and separator from each load's JSON settings; null if unreadable."""
    return _parse_settings(Inputs(spark, data_dir)).select(
        "entry_id",
        get_json_string("document", "$.loadType").alias("load_type"),
        get_json_string("document", "$.separator").alias("separator"),
    )


def fn_json_modify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set ``loadType`` to Full in each load's JSON settings, then extract it and the separator."""
    updated_settings = _parse_settings(Inputs(spark, data_dir)).select(
        "entry_id",
        set_json_field("document", "loadType", F.lit("Full")).alias("settings"),
    )
    json_fields = F.json_tuple("settings", "loadType", "separator").alias(
        "load_type", "separator"
    )
    return updated_settings.select("*", json_fields)


def _parse_settings(inputs: Inputs) -> DataFrame:
    entries = get_entries_by_type(inputs["load_log"], "settings", "message")
    return entries.withColumn("document", parse_json_object("message"))


def filter_predicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the log to failed checks and finished loads with a null or low row count."""
    is_failed_check = (F.col("entry_type") == "check") & F.col("message").like(
        "%TEST FAILED%"
    )
    has_low_count = F.isnull("count_rows") | F.col("count_rows").between(0, 100)
    finished_with_low_count = (
        F.col("status").isin("Succeeded", "Failed") & has_low_count
    )
    log = Inputs(spark, data_dir)["load_log"]
    return log.filter(is_failed_check | finished_with_low_count).select(
        "entry_id", "object_code", "status", "message"
    )
