"""Streaming jobs that update tables incrementally. Each replays its input in micro-batches.

Results are independent of arrival order, micro-batch boundaries and restarts.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.context import LoadContext
from varve.loaders.registry import INHERITED, RegistryLoader
from varve.operators.log_reports import LOAD_KEY
from varve.operators.rows import union_by_name
from varve.operators.temporal_joins import Timeline
from varve.plans.inputs import (
    ASSET_KEY,
    LANDING_ORDER,
    SITE_KEY,
    Inputs,
    create_manual_context,
    create_warehouse,
    region_or_unknown,
    format_report,
)
from varve.sources.table import CURRENT, QUARANTINE
from varve.sources.warehouse import Warehouse
from varve.spec import TableSpec
from varve.streaming.deliveries import replayed, start_streaming_load
from varve.streaming.sinks import (
    AppendLoader,
    AttemptsLoader,
    LateArrivingHistoryLoader,
    NewestRowLoader,
    TotalsLoader,
)

NUM_MICRO_BATCHES = 3


class StreamJob(NamedTuple):
    """A streaming job's source, input columns, micro-batch handler and result reader."""

    source: str
    columns: Sequence[str]
    load: Callable[[DataFrame, LoadContext], object]
    result: Callable[[], DataFrame]


def stream_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage each posting row exactly once, quarantining rows with a null key."""
    return _replay(spark, data_dir, posting_stage)


def stream_scd2_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain SCD2 asset history from Delta rows; late arrivals may split or remove versions."""
    return _replay(spark, data_dir, asset_history)


def stream_fact_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each posting, keeping the row from its latest batch regardless of arrival order."""
    return _replay(spark, data_dir, posting_fact)


def stream_master_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register new asset business keys as they arrive and return the full key registry."""
    return _replay(spark, data_dir, asset_registry)


def stream_cost_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily cost by site region as of posting time, retracting superseded postings."""
    return _replay(spark, data_dir, regional_costs)


def stream_load_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the load log and match start and end events to report durations and hung loads."""
    return _replay(spark, data_dir, load_attempts)


def posting_stage(warehouse: Warehouse, inputs: Inputs) -> StreamJob:
    """Build the job for ``stream_stage``."""
    schema_ddl = """
        row_id bigint, batch_at timestamp_ntz, posting_id bigint, posted_at timestamp_ntz,
        amount decimal(14,2), memo string"""
    spec = TableSpec("stage.posting", schema_ddl, LANDING_ORDER)
    loader = AppendLoader(warehouse, spec, required=["posting_id"])

    def read_result() -> DataFrame:
        return union_by_name(
            loader.table.read(partition).withColumn("stored_in", F.lit(label))
            for label, partition in {"stage": CURRENT, "quarantine": QUARANTINE}.items()
        ).select("row_id", "stored_in", *spec.values, "dw_session_no")

    return StreamJob("posting_extracts", spec.names, loader.run, read_result)


def asset_history(warehouse: Warehouse, inputs: Inputs) -> StreamJob:
    """Build the job for ``stream_scd2_load``."""
    schema_ddl = """
        system_code string, asset_number string, asset_name string, model_id bigint,
        site_id bigint"""
    staging_spec = TableSpec(
        "stage.asset",
        f"row_id bigint, batch_at timestamp_ntz, {schema_ddl}",
        ["row_id"],
        cluster_by=["asset_number"],
    )
    # asset_number comes first because its range in a micro-batch prunes more events than system_code.
    keys = ["asset_number", "system_code"]
    spec = TableSpec("domain.asset", schema_ddl, keys, newest_by=LANDING_ORDER)
    loader = LateArrivingHistoryLoader(
        warehouse, spec, AppendLoader(warehouse, staging_spec, required=ASSET_KEY)
    )
    output_columns = (
        *spec.names,
        "dw_version",
        "dw_start_date",
        "dw_end_date",
        "dw_is_current",
    )
    return StreamJob(
        "asset_extracts",
        staging_spec.names,
        loader.run,
        lambda: format_report(loader.read(), *output_columns),
    )


def posting_fact(warehouse: Warehouse, inputs: Inputs) -> StreamJob:
    """Build the job for ``stream_fact_upsert``."""
    loader = _create_latest_postings_loader(warehouse)
    columns = loader.spec.names
    return StreamJob(
        "posting_extracts", columns, loader.run, lambda: loader.read().select(*columns)
    )


def asset_registry(warehouse: Warehouse, inputs: Inputs) -> StreamJob:
    """Build the job for ``stream_master_keys``."""
    registry = RegistryLoader(
        warehouse, inputs.asset_domain(), inputs["source_systems"]
    )
    registry.inherit(inputs["key_registry"], create_manual_context())

    def read_result() -> DataFrame:
        inherited_df = registry.entries(INHERITED).selectExpr(
            "bk_hash", "false AS is_new", "mk_value AS known_mk", "mk_value"
        )
        return union_by_name(
            [inherited_df, registry.entries(CURRENT).withColumn("is_new", F.lit(True))]
        )

    return StreamJob(
        "asset_extracts", ["row_id", *ASSET_KEY], registry.run, read_result
    )


def regional_costs(warehouse: Warehouse, inputs: Inputs) -> StreamJob:
    """Build the job for ``stream_cost_by_region``.

    Regions are looked up only for the rows changed by each micro-batch.
    """
    fact_loader = _create_latest_postings_loader(warehouse)
    schema_ddl = (
        "posted_date date, region_code string, postings bigint, amount decimal(24,2)"
    )
    spec = TableSpec(
        "mart.cost",
        schema_ddl,
        ["posted_date", "region_code"],
        sources=[fact_loader.spec.name],
    )
    totals_loader = TotalsLoader(warehouse, spec)
    region_timeline = Timeline(
        inputs.real_site_versions(), SITE_KEY, "site_sk", ["region_code"]
    ).settle()

    def get_signed_changes() -> DataFrame:
        changes_df = region_timeline.look_up(
            fact_loader.last_changes().filter("posted_at IS NOT NULL"), "posted_at"
        )
        return changes_df.select(
            F.col("posted_at").cast("date").alias("posted_date"),
            region_or_unknown("region_code"),
            F.col("sign").alias("postings"),
            F.expr("sign * coalesce(amount, 0) AS amount"),
        )

    def load_batch(batch_df: DataFrame, context: LoadContext) -> None:
        fact_loader.run(batch_df, context)
        totals_loader.run(get_signed_changes, context)

    return StreamJob(
        "posting_extracts",
        fact_loader.spec.names,
        load_batch,
        lambda: totals_loader.read().select(*spec.names),
    )


def load_attempts(warehouse: Warehouse, inputs: Inputs) -> StreamJob:
    """Build the job for ``stream_load_attempts``."""
    common_ddl = (
        "entry_id bigint, session_no string, package_name string, object_code string"
    )
    status_spec = TableSpec(
        "log.status",
        f"{common_ddl}, logged_at timestamp_ntz, status string",
        ["entry_id"],
        cluster_by=LOAD_KEY,
    )
    schema_ddl = f"""
        {common_ddl}, started_at timestamp_ntz, outcome string, ended_at timestamp_ntz,
        duration_ms bigint"""
    spec = TableSpec("log.attempt", schema_ddl, LOAD_KEY)
    loader = AttemptsLoader(warehouse, spec, AppendLoader(warehouse, status_spec))
    status_filter = (
        "entry_type = 'status' AND status IN ('Running', 'Succeeded', 'Failed')"
    )
    return StreamJob(
        "load_log",
        [*status_spec.names, "entry_type"],
        lambda batch_df, context: loader.run(batch_df.filter(status_filter), context),
        lambda: loader.read().select(*spec.names).drop("package_name"),
    )


def _create_latest_postings_loader(warehouse: Warehouse) -> NewestRowLoader:
    schema_ddl = """
        posting_id bigint, row_id bigint, batch_at timestamp_ntz, site_id bigint,
        posted_at timestamp_ntz, cost_type string, amount decimal(14,2)"""
    spec = TableSpec(
        "mart.posting", schema_ddl, ["posting_id"], newest_by=["batch_at", "row_id"]
    )
    return NewestRowLoader(warehouse, spec)


def _replay(
    spark: SparkSession,
    data_dir: str,
    build_job: Callable[[Warehouse, Inputs], StreamJob],
) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    warehouse = create_warehouse(spark)
    job = build_job(warehouse, inputs)
    schema = inputs[job.source].select(*job.columns).schema
    with replayed(inputs.folder(job.source), schema, NUM_MICRO_BATCHES) as stream:
        start_streaming_load(
            stream, warehouse, build_job.__name__, job.load
        ).awaitTermination()
    return job.result()
