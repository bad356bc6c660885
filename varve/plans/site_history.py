"""Jobs that read, load and repair the stored site history, which has known data-quality issues."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.context import LoadContext, LoadType
from varve.functions.times import subtract_one_second, format_timestamp_seconds
from varve.layout import VALIDITY_COLUMN_NAMES
from varve.loaders.history import HistoryLoader
from varve.loaders.inherited import LegacyHistoryLoader
from varve.operators.calendar import explode_daily_spans, aggregate_daily_spans
from varve.operators.changes import build_change_set, build_new_versions
from varve.operators.history import (
    merge_periods,
    compute_net_changes,
    read_as_of_timestamps,
    roll_back_to,
    with_derived_end_date,
)
from varve.operators.pairs import HistoryPair, PointInTimeView
from varve.operators.repair import repair_versions
from varve.operators.temporal_joins import join_overlapping
from varve.operators.unknown_member import with_true_unknown_member
from varve.plans.dimensions import PAIR_COLUMN_NAMES
from varve.plans.inputs import (
    SITE_SPEC,
    SITE_KEY,
    SITE_STAGE_EFFECTIVE_AT,
    SITE_VALUE_COLUMNS,
    Inputs,
    create_manual_context,
    create_warehouse,
    region_or_unknown,
    format_report,
)
from varve.sources.pair_table import PairTable

SITE_NAMES = ("site_id", *SITE_VALUE_COLUMNS, *VALIDITY_COLUMN_NAMES)

AS_OF_TIMESTAMPS = (
    datetime(2024, 2, 29, 23, 59, 59, 500_000),
    datetime(2024, 3, 1),
    datetime(2024, 6, 1),
)
VIEW_TIMESTAMP = datetime(2024, 2, 15, 12)
REWIND_TO = datetime(2024, 3, 1)
CHANGES_FROM = datetime(2024, 1, 1)
CHANGES_TO = datetime(2024, 5, 1)
FIRST_CALENDAR_DAY = date(2024, 1, 1)
LAST_CALENDAR_DAY = date(2024, 5, 31)


def create_staging_context(
    load_type: LoadType = LoadType.FULL,
    effective_at: datetime = SITE_STAGE_EFFECTIVE_AT,
) -> LoadContext:
    """Create a test-session context for staged sites, so legacy data issues are logged, not fatal."""
    return LoadContext("testSession", "ETL", load_type, effective_at)


def detect_site_changes(inputs: Inputs, *passthrough_columns: str) -> DataFrame:
    """Build the change set for the staged sites, treating them as a full snapshot."""
    staged = inputs.staged_sites(*SITE_VALUE_COLUMNS, *passthrough_columns)
    history = inputs.real_site_versions()
    return build_change_set(
        staged, history, SITE_KEY, "site_sk", SITE_VALUE_COLUMNS, LoadType.FULL
    )


def classify_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each staged or current site as New, Update, Skip or Delete."""
    changes = detect_site_changes(Inputs(spark, data_dir))
    return changes.select(
        "site_id", "dw_row_change_type", "current_sk", "dw_last_version"
    )


def open_versions_from_source_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build versions for new and reinserted sites. A site's first version starts at ``opened_on``."""
    changes = detect_site_changes(Inputs(spark, data_dir), "opened_on").filter(
        "dw_row_change_type = 'New'"
    )
    new_versions = build_new_versions(
        changes, create_staging_context(), source_start="opened_on"
    )
    output_columns = (
        "site_id",
        "site_name",
        "region_code",
        "dw_version",
        "dw_start_date",
        "dw_end_date",
    )
    return format_report(new_versions, *output_columns)


def merge_into_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the staged snapshot into the stored history. ``stored_sk`` is 0 for inserted rows."""
    merged = _load_staged_sites(
        Inputs(spark, data_dir), create_staging_context(), backdated=False
    )
    return format_report(merged, "site_sk", "stored_sk", *SITE_NAMES)


def reload_backdated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discard history from ``REWIND_TO`` on and load the staged sites as a Delta backdated to it."""
    context = create_staging_context(LoadType.DELTA, REWIND_TO)
    merged = _load_staged_sites(Inputs(spark, data_dir), context, backdated=True)
    return format_report(merged, "stored_sk", *SITE_NAMES)


def _load_staged_sites(
    inputs: Inputs, context: LoadContext, backdated: bool
) -> DataFrame:
    warehouse = create_warehouse(inputs.spark)
    loader = LegacyHistoryLoader(
        warehouse, SITE_SPEC, inputs["site_versions"], backdated
    )
    loader.run(inputs["site_stage"], context)
    return loader.read().withColumn(
        "stored_sk", F.expr("if(dw_update_date IS NULL, site_sk, 0)")
    )


def repair_unknown_member(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace invalid unknown member rows with the canonical one and save the history."""
    history = Inputs(spark, data_dir)["site_versions"]
    repaired = with_true_unknown_member(history, SITE_SPEC, create_manual_context())
    return format_report(
        create_warehouse(spark).save(SITE_SPEC.name, repaired).read(),
        "site_sk",
        *SITE_NAMES,
    )


def repair_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild a consistent history from the corrupt one and publish it for incremental loading.

    As-of lookups return the same values as before, with new surrogate keys.
    """
    loader = HistoryLoader(create_warehouse(spark), SITE_SPEC)
    corrupt_history = Inputs(spark, data_dir).real_site_versions()
    context = LoadContext(
        "repair", "ETL", effective_at=SITE_STAGE_EFFECTIVE_AT - timedelta(seconds=1)
    )
    loader.adopt(
        repair_versions(corrupt_history, SITE_KEY, "site_sk", SITE_VALUE_COLUMNS),
        context,
    )
    return format_report(loader.read(), "site_sk", *SITE_NAMES)


def as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the site versions valid at each of the ``AS_OF_TIMESTAMPS``."""
    history = Inputs(spark, data_dir)["site_versions"]
    return format_report(
        read_as_of_timestamps(history, AS_OF_TIMESTAMPS, "as_of"),
        "as_of",
        "site_sk",
        *SITE_NAMES,
    )


def rewind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back the history to its state just before ``REWIND_TO`` and save it."""
    rolled_back = roll_back_to(
        Inputs(spark, data_dir)["site_versions"], REWIND_TO, "site_sk"
    )
    return format_report(
        create_warehouse(spark).save(SITE_SPEC.name, rolled_back).read(),
        "site_sk",
        *SITE_NAMES,
    )


def create_site_pair_table(inputs: Inputs) -> PairTable:
    """Save the site versions as a current table and a history table."""
    pair = HistoryPair.split(inputs["site_versions"], SITE_KEY, "site_sk")
    table = PairTable(
        create_warehouse(inputs.spark).table(SITE_SPEC.name, pair.history.schema)
    )
    table.overwrite(pair)
    return table


def as_of_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the current and history tables, then query both through one view at ``VIEW_TIMESTAMP``."""
    current, history = create_site_pair_table(Inputs(spark, data_dir)).read()
    pair = HistoryPair(current.drop("dw_session_no"), history.drop("dw_session_no"))
    view = PointInTimeView(pair.versions(), "site_as_of", "site_sk")
    return format_report(view.at(VIEW_TIMESTAMP), *SITE_NAMES)


def rewind_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the current and history tables, then roll both back to ``REWIND_TO`` in one write."""
    table = create_site_pair_table(Inputs(spark, data_dir))
    table.overwrite(table.read().rewound(REWIND_TO, SITE_KEY, "site_sk"))
    return format_report(
        table.read().stacked(),
        "site_sk",
        "site_id",
        "site_name",
        "region_code",
        *PAIR_COLUMN_NAMES,
    )


def derive_end_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each stored end date with the one derived from the next version's start date."""
    history = Inputs(spark, data_dir)["site_versions"].select(
        "site_sk", "site_id", *VALIDITY_COLUMN_NAMES
    )
    return with_derived_end_date(history, SITE_KEY, "site_sk", "derived_end").select(
        "site_sk",
        "site_id",
        "dw_version",
        format_timestamp_seconds("dw_start_date").alias("dw_start_date"),
        format_timestamp_seconds("dw_end_date").alias("old_end_date"),
        format_timestamp_seconds("derived_end").alias("new_end_date"),
        F.expr("dw_end_date != derived_end AS is_changed"),
    )


def join_previous_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each version to those valid one second before its start, to compare old and new values."""
    history = Inputs(spark, data_dir)["site_versions"]
    versions = history.select(
        "site_sk",
        "site_id",
        "region_code",
        "area_m2",
        subtract_one_second("dw_start_date").alias("eve"),
    )
    previous_versions = history.selectExpr(
        "site_id",
        "site_sk AS previous_sk",
        "region_code AS region_before",
        "area_m2 AS area_before",
        "dw_start_date",
        "dw_end_date",
    )
    validity_columns = ("dw_start_date", "dw_end_date")
    pairs = join_overlapping(
        versions,
        previous_versions,
        SITE_KEY,
        ("eve", "eve"),
        validity_columns,
        "site_sk",
    )
    return pairs.selectExpr(
        "site_sk",
        "coalesce(previous_sk, 0) AS previous_sk",
        "site_id",
        """CASE WHEN dw_end_date = eve THEN 'adjoins' WHEN dw_end_date > eve THEN 'overlaps'
                ELSE 'none' END AS relation""",
        "region_before",
        "region_code AS region_after",
        "area_m2 - area_before AS area_change",
    )


def join_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version count, site count and floor area per region at the start of each day."""
    history = Inputs(spark, data_dir).real_site_versions()
    with_region = history.withColumn("region_code", region_or_unknown("region_code"))
    spans = aggregate_daily_spans(
        with_region,
        FIRST_CALENDAR_DAY,
        LAST_CALENDAR_DAY,
        ["region_code"],
        "site_id",
        ["area_m2"],
    )
    return explode_daily_spans(spans).selectExpr(
        "calendar_date",
        "region_code",
        "versions",
        "distinct_values AS sites",
        "CAST(coalesce(area_m2, 0) AS decimal(30,4)) AS area_m2",
    )


def changes_between_instants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the net site inserts, deletes and updates between ``CHANGES_FROM`` and ``CHANGES_TO``."""
    history = Inputs(spark, data_dir).real_site_versions()
    return compute_net_changes(
        history, SITE_KEY, "site_sk", SITE_VALUE_COLUMNS, CHANGES_FROM, CHANGES_TO
    )


def compact_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the site history into a dimension that tracks only name and region changes."""
    dimension_columns = ("site_id", "site_name", "region_code")
    periods = merge_periods(
        Inputs(spark, data_dir).real_site_versions(), dimension_columns, "site_sk"
    )
    return format_report(
        periods,
        "first_sk",
        *dimension_columns,
        "dw_start_date",
        "dw_end_date",
        "merged_versions",
    )
