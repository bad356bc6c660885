"""Data-quality reports on the extracts and stored site history. Failed checks do not raise by default."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.functions.hashing import (
    to_compatible_strings,
    concat_with_trailing_separator,
)
from varve.functions.names import any_null, list_differing_fields
from varve.functions.text import normalise_key
from varve.functions.times import (
    instant,
    recent_midnights,
    format_timestamp_seconds,
    diff_in_seconds,
)
from varve.layout import VALIDITY_COLUMN_NAMES
from varve.operators.batches import check_raw_batches
from varve.operators.calendar import explode_daily_spans, aggregate_daily_spans
from varve.operators.checks import (
    CARDINALITY_DAYS,
    HISTORY_CHECKS,
    KEY_CHECKS,
    ROW_FLAGS,
    UNKNOWN_MEMBER_CHECK,
    evaluate_checks,
    compute_batch_metrics,
    flag_versions,
    compute_history_metrics,
    raise_if_fatal,
)
from varve.operators.rows import get_latest_per_key, union_by_name
from varve.operators.skew import spread_join
from varve.operators.temporal_joins import join_overlapping
from varve.plans.inputs import (
    ASSET_KEY,
    EXTRACT_KEYS,
    SITE_SPEC,
    SITE_KEY,
    SITE_STAGE_EFFECTIVE_AT,
    SITE_VALUE_COLUMNS,
    Inputs,
    create_warehouse,
    format_report,
)
from varve.session import create_control_table
from varve.sources.scratch import store
from varve.spec import RowLimits, Severity

EXTRACT_LIMITS = RowLimits(lower=100, upper=50_000, snapshot_upper=100_000_000)

# Maps each asset reference type to its extract and asset number column.
ASSET_REFERENCES = {
    "status": ("status_extracts", "asset_number"),
    "posting": ("posting_extracts", "asset_number"),
    "link_parent": ("link_extracts", "parent_number"),
    "link_child": ("link_extracts", "child_number"),
}


def check_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the keys and row count of each raw batch in every extract."""
    inputs = Inputs(spark, data_dir)
    series = inputs.series()
    return union_by_name(
        check_raw_batches(inputs[name], keys, series, EXTRACT_LIMITS).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name, keys in EXTRACT_KEYS.items()
    )


def evaluate_and_log_checks(
    spark: SparkSession,
    metrics: Mapping,
    severities: Mapping[str, Severity],
    strict: bool = False,
) -> DataFrame:
    """Evaluate checks on the site table's metrics, then log and return the results."""
    results = evaluate_checks(metrics, severities)
    log = create_warehouse(spark).check_log
    log.append(SITE_SPEC.name, results)
    if strict:
        raise_if_fatal(results)
    return log.entries().drop("object_code", "logged_at")


def check_target_against_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the raw staged sites with the current rows of the stored history."""
    inputs = Inputs(spark, data_dir)
    current = inputs["site_versions"].filter("dw_is_current")
    metrics = compute_batch_metrics(inputs["site_stage"], current, SITE_KEY, "site_sk")
    return evaluate_and_log_checks(spark, metrics, KEY_CHECKS | UNKNOWN_MEMBER_CHECK)


def run_history_checks(
    spark: SparkSession,
    data_dir: str,
    severities: Mapping[str, Severity] | None = None,
    strict: bool = False,
) -> DataFrame:
    """Run all site history checks and add the table's start date range and row count.

    Args:
        severities: Overrides for the default severities, e.g. to downgrade a check to a warning.
        strict: Raise ``ChecksFailed`` after logging if a fatal check failed.
    """
    history = Inputs(spark, data_dir)["site_versions"]
    metrics = compute_history_metrics(
        history, SITE_KEY, "site_sk", SITE_STAGE_EFFECTIVE_AT
    )
    results = evaluate_and_log_checks(
        spark, metrics, {**HISTORY_CHECKS, **(severities or {})}, strict
    )
    return results.withColumns(
        {
            "first_start": instant(metrics["first_start"]),
            "last_start": instant(metrics["last_start"]),
            "total_rows": F.lit(metrics["total_rows"]).cast("bigint"),
        }
    )


def flag_site_versions(inputs: Inputs) -> DataFrame:
    """Return every site version with flags for the history checks it fails."""
    history = inputs["site_versions"].select(
        "site_sk", "site_id", *VALIDITY_COLUMN_NAMES
    )
    return flag_versions(history, SITE_KEY, "site_sk", SITE_STAGE_EFFECTIVE_AT)


def failed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return site versions that fail a history check, with one flag per check to guide repair."""
    failed = flag_site_versions(Inputs(spark, data_dir)).filter(" OR ".join(ROW_FLAGS))
    output_columns = (
        "site_sk",
        "site_id",
        "dw_version",
        "dw_start_date",
        "dw_end_date",
        *ROW_FLAGS,
    )
    return format_report(failed, *output_columns)


def check_no_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pair of overlapping versions of a site, with the overlap interval."""
    history = Inputs(spark, data_dir)["site_versions"]
    low, high = (
        history.selectExpr(
            "site_id",
            f"site_sk AS {side}_sk",
            f"dw_start_date AS {side}_start",
            f"dw_end_date AS {side}_end",
        )
        for side in ("low", "high")
    )
    pairs = join_overlapping(
        low, high, SITE_KEY, ("low_start", "low_end"), ("high_start", "high_end")
    )
    start = F.greatest("low_start", "high_start")
    end = F.least("low_end", "high_end")
    return pairs.filter("low_sk < high_sk").select(
        "site_id",
        "low_sk",
        "high_sk",
        format_timestamp_seconds(start).alias("overlap_start"),
        format_timestamp_seconds(end).alias("overlap_end"),
        (diff_in_seconds(start, end) + 1).alias("overlap_seconds"),
    )


def check_daily_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sites with multiple valid versions at any midnight in the three days up to each batch."""
    inputs = Inputs(spark, data_dir)
    batch_days = [
        (batch_at, day.date())
        for batch_at in inputs.series().times
        for day in recent_midnights(batch_at, CARDINALITY_DAYS)
    ]
    days = [day for _, day in batch_days] or [SITE_STAGE_EFFECTIVE_AT.date()]
    spans = aggregate_daily_spans(
        inputs["site_versions"], min(days), max(days), SITE_KEY, "dw_version"
    )
    calendar = create_control_table(
        spark, batch_days, "batch_at timestamp_ntz, calendar_date date"
    )
    return (
        explode_daily_spans(spans.filter("versions > 1"))
        .join(calendar, "calendar_date")
        .selectExpr(
            "batch_at",
            "calendar_date",
            "site_id",
            "versions AS valid_rows",
            "distinct_values AS distinct_versions",
        )
    )


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate posting IDs per batch, classified as repeat, resent or conflict."""
    postings = Inputs(spark, data_dir)["posting_extracts"].filter(
        "posting_id IS NOT NULL"
    )
    keys = ["batch_at", "posting_id"]
    value_columns = [name for name in postings.columns if name not in (*keys, "row_id")]
    # Duplicates are rare, so find them first using only the key columns.
    duplicate_keys = postings.groupBy(*keys).count().filter("count > 1")
    record_counts = (
        spread_join(postings, duplicate_keys, keys, "left_semi")
        .groupBy(*keys, "row_id", F.struct(*value_columns).alias("content"))
        .count()
    )
    kind_expr = "if(variants > 1, 'conflict', if(landings > 1, 'resent', 'repeat'))"
    return (
        record_counts.groupBy(*keys)
        .agg(
            F.sum("count").alias("row_count"),
            F.count("*").alias("landings"),
            F.count_distinct("content").alias("variants"),
            F.max("row_id").alias("winning_row_id"),
        )
        .selectExpr(
            *keys,
            "row_count",
            "landings",
            "variants",
            f"{kind_expr} AS kind",
            "winning_row_id",
        )
    )


def key_spelling_clashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct asset keys that collide once normalised, as in a case-insensitive source."""
    inputs = Inputs(spark, data_dir)
    asset_keys = union_by_name(
        inputs[name].select(
            *ASSET_KEY, F.lit(name == "asset_extracts").alias("in_register")
        )
        for name in ("asset_extracts", "status_extracts", "posting_extracts")
    )
    normalised_keys = {
        "match_system": normalise_key("system_code"),
        "match_number": normalise_key("asset_number"),
    }
    key_variants = (
        asset_keys.dropna()
        .groupBy(*ASSET_KEY)
        .agg(F.count("*").alias("row_count"), F.max("in_register").alias("in_register"))
        .withColumns(normalised_keys)
    )
    key_variants = store(key_variants).rows
    collisions = (
        key_variants.groupBy(*normalised_keys)
        .agg(F.count("*").alias("spellings"))
        .filter("spellings > 1")
    )
    return spread_join(key_variants, collisions, list(normalised_keys), "inner").select(
        *ASSET_KEY, *normalised_keys, "spellings", "row_count", "in_register"
    )


def hash_blind_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged site changes that change detection with compatible hashes would miss."""
    inputs = Inputs(spark, data_dir)
    current = inputs["site_versions"].filter("dw_is_current")

    def with_hash_input(sites: DataFrame, struct_name: str) -> DataFrame:
        hash_input = concat_with_trailing_separator(
            to_compatible_strings(sites, ["site_id", *SITE_VALUE_COLUMNS])
        )
        return sites.select(
            "site_id",
            F.struct(*SITE_VALUE_COLUMNS, hash_input.alias("text")).alias(struct_name),
        )

    staged = with_hash_input(inputs.staged_sites(*SITE_VALUE_COLUMNS), "staged")
    stored = with_hash_input(
        get_latest_per_key(current, SITE_KEY, ["site_sk"], SITE_VALUE_COLUMNS), "stored"
    )
    compared = staged.join(stored, "site_id").select(
        "site_id",
        F.expr("if(staged.text = stored.text, staged.text, NULL) AS hashed_text"),
        list_differing_fields("staged", "stored", SITE_VALUE_COLUMNS).alias(
            "changed_columns"
        ),
    )
    return compared.filter("hashed_text IS NOT NULL AND changed_columns != ''")


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find assets referenced by statuses, links or postings but missing from the same snapshot."""
    inputs = Inputs(spark, data_dir)
    references = union_by_name(
        inputs[extract].selectExpr(
            f"'{kind}' AS kind",
            "batch_at",
            "system_code",
            f"{number_column} AS asset_number",
            "row_id",
        )
        for kind, (extract, number_column) in ASSET_REFERENCES.items()
    )
    snapshot_refs = references.filter(
        inputs.series().snapshots().holds() & ~any_null(ASSET_KEY)
    )
    assets = inputs["asset_extracts"].groupBy(*ASSET_KEY)
    return (
        spread_join(
            snapshot_refs,
            assets.agg(F.collect_set("batch_at").alias("batches")),
            ASSET_KEY,
        )
        .filter("batches IS NULL OR NOT array_contains(batches, batch_at)")
        .groupBy("kind", "batch_at", *ASSET_KEY)
        .agg(
            F.count_distinct("row_id").alias("referring_rows"),
            F.bool_or(F.isnotnull("batches")).alias("known_elsewhere"),
        )
    )
