"""Individual load steps, each run in isolation so that its output can be inspected."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.functions.hashing import (
    to_compatible_strings,
    concat_with_trailing_separator,
)
from varve.layout import VALIDITY_COLUMN_NAMES
from varve.loaders.presets import loader_for
from varve.operators.batches import diff_snapshots
from varve.operators.changes import expire_changed_versions, build_new_versions
from varve.operators.columns import (
    convert_floats,
    rename_by_position,
    with_audit_columns,
    without_technical_columns,
)
from varve.operators.pairs import HistoryPair
from varve.operators.rows import (
    delete_matching,
    delete_where,
    flag_deleted,
    get_latest_per_key,
    update_matching,
    with_valid_keys,
)
from varve.operators.unknown_member import with_unknown_member
from varve.plans.dimensions import ASSET_COLUMNS, PAIR_COLUMN_NAMES
from varve.plans.inputs import (
    ASSET_KEY,
    EXTRACT_KEYS,
    LANDING_ORDER,
    LINK_KEY,
    SITE_KEY,
    SITE_STAGE_EFFECTIVE_AT,
    Inputs,
    create_manual_context,
    create_warehouse,
    format_report,
)
from varve.plans.site_history import (
    SITE_NAMES,
    detect_site_changes,
    create_staging_context,
)
from varve.sources.query import evaluate_query
from varve.spec import Floats, TableSpec

CURRENT_AREA_BY_REGION = """
    SELECT region_code, count(*) AS versions, sum(area_m2) AS area_m2
    FROM sites WHERE dw_is_current GROUP BY region_code
"""


def read_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the staged sites with their declared schema."""
    return Inputs(spark, data_dir)["site_stage"]


def read_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize a user-supplied SQL query (current area per region) for use as a load source."""
    tables = {"sites": Inputs(spark, data_dir)["site_versions"]}
    return evaluate_query(spark, CURRENT_AREA_BY_REGION, tables).rows


def ensure_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a table if it does not exist and append the models; repeating ``ensure`` is a no-op."""
    models_df = Inputs(spark, data_dir)["model_extracts"]
    table = create_warehouse(spark).table("store.model", models_df.schema)
    table.ensure()
    table.append(models_df)
    table.ensure()
    return table.read()


def recreate_stage_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recreate the site staging table with a surrogate key, and fill it."""
    loader = loader_for(
        "stage",
        create_warehouse(spark),
        "stage.site",
        columns="site_id bigint, site_name string",
        keys=SITE_KEY,
        surrogate_key="stage_key",
        newest_by=LANDING_ORDER,
    )
    loader.table.recreate()
    loader.run(Inputs(spark, data_dir)["site_stage"], create_manual_context())
    return loader.read()


def overwrite_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a table from its own contents, keeping only the latest record per model."""
    table = create_warehouse(spark).save(
        "store.model", Inputs(spark, data_dir)["model_extracts"]
    )
    value_columns = [name for name in table.schema.names if name != "model_id"]
    models_df = table.read().dropna(subset="model_id")
    table.overwrite(
        get_latest_per_key(
            models_df, ["model_id"], ["batch_at", "row_id"], value_columns
        )
    )
    return table.read()


def append_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the links from full snapshots, then append the links from the remaining batches."""
    inputs = Inputs(spark, data_dir)
    links_df = inputs["link_extracts"]
    in_snapshot = inputs.series().snapshots().holds()
    table = create_warehouse(spark).save("store.link", links_df.filter(in_snapshot))
    table.append(links_df.filter(~in_snapshot))
    return table.read()


def update_from(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply an SCD Type 1 update to the name in all versions of each staged site."""
    inputs = Inputs(spark, data_dir)
    assignments = {"site_name": F.col("site_name")}
    updated_df = update_matching(
        inputs["site_versions"],
        inputs.staged_sites(*assignments),
        SITE_KEY,
        assignments,
    )
    return updated_df.select("site_sk", "site_id", "site_name")


def delete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete credits and postings for any site that was ever deleted, and return the rest."""
    inputs = Inputs(spark, data_dir)
    debits_df = delete_where(inputs["posting_extracts"], F.col("amount") < 0)
    deleted_sites_df = inputs["site_versions"].filter("dw_is_deleted")
    return delete_matching(
        debits_df.select("row_id", "site_id", "amount"), deleted_sites_df, SITE_KEY
    )


def map_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select model catalogue columns and map them to mart column names by position."""
    models_df = Inputs(spark, data_dir)["model_extracts"]
    return rename_by_position(
        models_df,
        ["model_id", "model_name", "list_price"],
        ["model_no", "title", "price"],
    )


def drop_technical_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the upstream load's technical columns from the staged sites."""
    return without_technical_columns(Inputs(spark, data_dir)["site_stage"])


def normalize_floats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each asset's rating both rounded (domain layer) and truncated (data store)."""
    assets_df = Inputs(spark, data_dir)["asset_extracts"]
    ratings_df = assets_df.selectExpr(
        "row_id", "rated_kw AS rounded_kw", "rated_kw AS whole_kw"
    )
    return convert_floats(
        convert_floats(ratings_df, Floats.ROUND, ["rounded_kw"]), Floats.TRUNCATE
    )


def stamp_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the run's audit columns (session, package and timestamp) to the links."""
    return with_audit_columns(
        Inputs(spark, data_dir)["link_extracts"], create_manual_context()
    )


def composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each link record's key columns and batch timestamp into a composite key."""
    links_df = Inputs(spark, data_dir)["link_extracts"]
    key_expr = concat_with_trailing_separator(
        to_compatible_strings(links_df, [*LINK_KEY, "batch_at"])
    )
    return links_df.select("row_id", key_expr.alias("key_text"))


def add_unknown_member(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the unknown member to the latest assets, using ``row_id`` as the surrogate key."""
    schema_ddl = f"{ASSET_COLUMNS}, model_id bigint, rated_kw double"
    spec = TableSpec(
        "mart.asset", schema_ddl, ASSET_KEY, "row_id", unknown_member="integers"
    )
    assets_df = Inputs(spark, data_dir).latest_assets("row_id", *spec.values)
    return with_unknown_member(assets_df, spec, create_manual_context())


def filter_valid_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter model rows for a mart load, dropping null keys and the upstream unknown member."""
    return with_valid_keys(Inputs(spark, data_dir)["model_extracts"], ["model_id"])


def current_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the site versions flagged as current."""
    sites_df = Inputs(spark, data_dir)["site_versions"]
    return format_report(sites_df.filter("dw_is_current"), "site_sk", *SITE_NAMES)


def detect_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current sites that are missing from the staged snapshot."""
    changes_df = detect_site_changes(Inputs(spark, data_dir))
    return changes_df.filter("dw_row_change_type = 'Delete'").select(
        "site_id", "current_sk"
    )


def close_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expire changed and deleted sites, and return the validity columns of all stored versions."""
    return format_report(
        _closed(Inputs(spark, data_dir)), "site_sk", "site_id", *VALIDITY_COLUMN_NAMES
    )


def open_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build versions for the new, changed and reactivated sites in the staged snapshot."""
    return format_report(
        build_new_versions(
            detect_site_changes(Inputs(spark, data_dir)), create_staging_context()
        ),
        *SITE_NAMES,
    )


def resume_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reactivated site with its next version number."""
    changes_df = detect_site_changes(Inputs(spark, data_dir))
    reactivated_df = changes_df.filter(
        "dw_row_change_type = 'New' AND dw_last_version IS NOT NULL"
    )
    return build_new_versions(reactivated_df, create_staging_context()).select(
        "site_id", "dw_version"
    )


def archive_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the site history table after moving superseded and deleted versions into it."""
    pair = HistoryPair.split(_closed(Inputs(spark, data_dir)), SITE_KEY, "site_sk")
    return format_report(pair.history, "site_sk", "site_id", *PAIR_COLUMN_NAMES[1:])


def soft_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current site rows, soft-deleting those missing from the staged snapshot."""
    current_df = Inputs(spark, data_dir)["site_versions"].filter("dw_is_current")
    flagged_df = flag_deleted(current_df, detect_deletes(spark, data_dir), SITE_KEY)
    return flagged_df.select("site_sk", "site_id", "dw_is_deleted")


def snapshot_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status rows added or removed in each full snapshot.

    Entire rows are compared, so no key is required.
    """
    inputs = Inputs(spark, data_dir)
    columns = [*EXTRACT_KEYS["status_extracts"], "status_attribute"]
    return diff_snapshots(inputs["status_extracts"], columns, inputs.series())


def _closed(inputs: Inputs) -> DataFrame:
    return expire_changed_versions(
        inputs["site_versions"],
        detect_site_changes(inputs),
        SITE_KEY,
        SITE_STAGE_EFFECTIVE_AT,
    )
