"""Input table schemas, readers and shared helpers for the asset warehouse jobs."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.context import LoadContext, LoadType
from varve.functions.times import format_timestamp_seconds
from varve.layout import UNKNOWN_KEY
from varve.operators.batches import BatchSeries
from varve.operators.columns import convert_floats
from varve.operators.master_keys import KeyDomain
from varve.operators.rows import get_latest_per_key, with_valid_keys
from varve.operators.unknown_member import UNKNOWN_CODE
from varve.sources.folders import Folder, create_work_folder
from varve.sources.warehouse import Warehouse
from varve.spec import Floats, TableSpec, UnknownMember

_LANDING_COLUMNS = "row_id bigint, batch_at timestamp_ntz"

# Extracts hold the raw rows of every batch: `row_id` is the ingestion order, `batch_at` the batch.
SCHEMAS = {
    "load_batches": """
        batch_at timestamp_ntz, load_type string, session_no string, package_name string,
        read_at timestamp_ntz""",
    "source_systems": "system_code string, system_key bigint, system_name string",
    "key_domains": "domain_key bigint, domain_code string, domain_version string",
    "key_registry": "bk_hash string, domain_key bigint, mk_column_name string, mk_value bigint",
    "posting_extracts": f"""
        {_LANDING_COLUMNS}, posting_id bigint, system_code string, asset_number string, site_id bigint,
        posted_at timestamp_ntz, cost_type string, quantity double, amount decimal(14,2),
        memo string""",
    "asset_extracts": f"""
        {_LANDING_COLUMNS}, system_code string, asset_number string, asset_name string, model_id bigint,
        site_id bigint, rated_kw double, serial_no string, asset_guid string, installed_on string,
        purchase_price string, notes string""",
    "status_extracts": f"""
        {_LANDING_COLUMNS}, system_code string, asset_number string, status_code string,
        status_attribute string""",
    "link_extracts": f"""
        {_LANDING_COLUMNS}, system_code string, parent_number string, child_number string, link_role string,
        share_pct decimal(5,2), load_factor double""",
    "model_extracts": f"""
        {_LANDING_COLUMNS}, system_code string, model_id bigint, model_key bigint, model_name string,
        category string, unit_code string, list_price decimal(12,2), weight_kg double""",
    "site_versions": """
        site_sk bigint, site_id bigint, site_name string, region_code string, street string,
        locality string, area_m2 decimal(20,4), dw_version int, dw_start_date timestamp_ntz,
        dw_end_date timestamp_ntz, dw_is_current boolean, dw_is_deleted boolean,
        dw_session_no string""",
    "site_stage": """
        row_id bigint, site_id bigint, site_name string, region_code string, street string,
        locality string, area_m2 double, opened_on date, session_no string, package_name string,
        load_date_time timestamp_ntz""",
    "load_log": """
        entry_id bigint, logged_at timestamp_ntz, session_no string, package_name string,
        object_code string, entry_type string, status string, count_rows bigint, load_type string,
        message string""",
}

LANDING_ORDER = ("row_id",)
ASSET_KEY = ("system_code", "asset_number")
LINK_KEY = ("system_code", "parent_number", "child_number")
SITE_KEY = ("site_id",)
EXTRACT_KEYS = {
    "posting_extracts": ("posting_id",),
    "asset_extracts": ASSET_KEY,
    "status_extracts": (*ASSET_KEY, "status_code"),
    "link_extracts": LINK_KEY,
    "model_extracts": ("model_id",),
}

SITE_VALUE_COLUMNS = ("site_name", "region_code", "street", "locality", "area_m2")
SITE_STAGE_EFFECTIVE_AT = datetime(2024, 6, 1)
SITE_SPEC = TableSpec(
    name="domain.site",
    columns="""
        site_id bigint, site_name string, region_code varchar(3), street string, locality string,
        area_m2 double""",
    keys=SITE_KEY,
    surrogate_key="site_sk",
    newest_by=LANDING_ORDER,
    floats=Floats.ROUND,
    unknown_member=UnknownMember.INTEGERS,
    sources=("site_stage",),
)

# The open-ended date (year 9999) overflows the nanosecond timestamps of many reporting tools.
_VALIDITY_DATE_COLUMNS = (
    "dw_start_date",
    "dw_end_date",
    "scd_start_date",
    "scd_end_date",
)


class Inputs:
    """Reader for the input tables stored at ``<data_dir>/<name>.parquet``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self._root = Folder(spark, data_dir)

    def folder(self, name: str) -> Folder:
        """Return the table's location, which may be a directory or a single file."""
        return self._root / f"{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        reader = (
            self.spark.read.schema(SCHEMAS[name])
            if name in SCHEMAS
            else self.spark.read
        )
        return reader.parquet(self.folder(name).path)

    def series(self) -> BatchSeries:
        """Read the batch series for the extracts."""
        return BatchSeries.read(self["load_batches"])

    def latest_postings(self, *value_columns: str) -> DataFrame:
        """Return the latest record for each posting."""
        postings = self["posting_extracts"].filter("posting_id IS NOT NULL")
        return get_latest_per_key(
            postings, ["posting_id"], ["batch_at", "row_id"], value_columns
        )

    def first_postings(self, *value_columns: str) -> DataFrame:
        """Return each posting's last record from the earliest batch that contains it."""
        postings = self["posting_extracts"].filter("posting_id IS NOT NULL")
        return get_latest_per_key(
            postings, ["posting_id"], first_delivery_order(), value_columns
        )

    def latest_assets(self, *value_columns: str) -> DataFrame:
        """Return the latest record for each asset."""
        assets = self["asset_extracts"].dropna(subset=ASSET_KEY)
        return get_latest_per_key(
            assets, ASSET_KEY, ["batch_at", "row_id"], value_columns
        )

    def staged_sites(self, *value_columns: str) -> DataFrame:
        """Return the latest staged row per valid site key, rounding areas to the stored scale."""
        sites = with_valid_keys(self["site_stage"], SITE_KEY)
        return convert_floats(
            get_latest_per_key(sites, SITE_KEY, LANDING_ORDER, value_columns),
            SITE_SPEC.floats,
        )

    def real_site_versions(self) -> DataFrame:
        """The site history without the unknown member and the rows that pose as it."""
        return self["site_versions"].filter(f"site_id != {UNKNOWN_KEY}")

    def asset_domain(self) -> KeyDomain:
        """Look up the key domain for asset master keys."""
        return KeyDomain.find(
            self["key_domains"], "asset", "2", "AssetMK", ["asset_number"]
        )


def first_delivery_order() -> Sequence[Column | str]:
    """Return sort keys that rank the last ingested row of the earliest batch highest."""
    return [F.expr("TIMESTAMP_NTZ '1970-01-01' - batch_at"), "row_id"]


def create_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in the session's shared work folder."""
    return Warehouse(spark, create_work_folder(spark, "warehouse").path)


def create_manual_context() -> LoadContext:
    """Create the load context for a manually triggered job outside any batch series."""
    return LoadContext("adminSession", "ETL", LoadType.FULL)


def region_or_unknown(name: str) -> Column:
    """A column of region codes, with the unknown member's code in place of null."""
    return F.coalesce(name, F.lit(UNKNOWN_CODE)).alias(name)


def format_report(df: DataFrame, *columns: str) -> DataFrame:
    """Select the given columns, formatting validity dates as ``yyyy-MM-dd HH:mm:ss`` strings."""
    return df.select(
        *[
            format_timestamp_seconds(c).alias(c) if c in _VALIDITY_DATE_COLUMNS else c
            for c in columns
        ]
    )
