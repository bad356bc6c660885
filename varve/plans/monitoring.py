"""Monitoring reports built from the nightly load log."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.functions.times import instant
from varve.operators import log_reports
from varve.operators.row_limits import apply_limits, learn_limits
from varve.plans.inputs import Inputs, create_warehouse

TRAINING_CUTOFF = datetime(2024, 4, 24)


def load_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each load's latest status and whether a session rerun would run or skip it."""
    return log_reports.get_latest_statuses(Inputs(spark, data_dir)["load_log"])


def load_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the rows read and written per table from the log messages of successful loads."""
    return log_reports.sum_row_counts(Inputs(spark, data_dir)["load_log"])


def resolve_load_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each load's effective type and options, writing the type back into its settings."""
    return log_reports.resolve_settings(Inputs(spark, data_dir)["load_log"])


def check_read_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find loads with more than one second of clock skew between source read time and log time."""
    return log_reports.find_clock_skew(Inputs(spark, data_dir)["load_log"])


def check_message_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count passes, warnings and failures per package and check."""
    return log_reports.summarize_checks(Inputs(spark, data_dir)["load_log"])


def dependency_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tables downstream of failed loads per session, with the nearest upstream failure."""
    return log_reports.find_impacted_tables(Inputs(spark, data_dir)["load_log"])


def learn_row_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn and save row count limits from loads before ``TRAINING_CUTOFF``; validate the rest."""
    successful_entries = Inputs(spark, data_dir)["load_log"].filter(
        "status = 'Succeeded' AND count_rows >= 0"
    )
    loads = log_reports.get_entries_by_type(
        successful_entries, "status", "object_code", "count_rows", "logged_at"
    )
    is_training = F.col("logged_at") < instant(TRAINING_CUTOFF)
    limits = create_warehouse(spark).save(
        "control.row_limits", learn_limits(loads.filter(is_training))
    )
    return apply_limits(loads.filter(~is_training), limits.read()).drop("logged_at")
