"""Operational jobs: load sessions, audits, batch validation, crash recovery and late batches."""

from contextlib import suppress
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from varve.context import LoadContext
from varve.loaders.base import Batch
from varve.loaders.history import HistoryLoader
from varve.loaders.presets import loader_for
from varve.loaders.series import landed_batches
from varve.operators.skew import spread_join
from varve.plans.dimensions import ASSET_COLUMNS, LINK_KEY_COLUMNS, PAIR_COLUMN_NAMES
from varve.plans.feeds import Feed
from varve.plans.inputs import (
    ASSET_KEY,
    LANDING_ORDER,
    LINK_KEY,
    SITE_SPEC,
    Inputs,
    create_manual_context,
    create_warehouse,
    format_report,
)
from varve.session import create_control_table, run_concurrently
from varve.sources.logs import Status
from varve.sources.table import CURRENT
from varve.sources.warehouse import Warehouse
from varve.spec import RowLimits, TableSpec


class AssetMart:
    """Data mart with two staging tables, an asset dimension and a posting fact table."""

    def __init__(self, warehouse: Warehouse):
        self.spark = warehouse.spark
        asset_columns = f"{ASSET_COLUMNS}, model_id bigint, site_id bigint"
        self.asset_stage = loader_for(
            "stage",
            warehouse,
            "stage.asset",
            columns=asset_columns,
            keys=ASSET_KEY,
            newest_by=LANDING_ORDER,
        )
        self.posting_stage = loader_for(
            "stage",
            warehouse,
            "stage.posting",
            columns=f"posting_id bigint, {ASSET_COLUMNS}, amount decimal(14,2)",
            keys=["posting_id"],
            newest_by=LANDING_ORDER,
        )
        self.assets = loader_for(
            "mart_dimension",
            warehouse,
            "mart.asset",
            columns=asset_columns,
            keys=ASSET_KEY,
            surrogate_key="asset_key",
            cluster_by=(),
            sources=["stage.asset"],
        )
        self.postings = loader_for(
            "fact",
            warehouse,
            "mart.posting",
            columns="posting_id bigint, asset_key bigint, amount decimal(14,2)",
            keys=["posting_id"],
            surrogate_key="posting_key",
            sources=["stage.posting"],
            parent={
                "table": "mart.asset",
                "surrogate_key": "asset_key",
                "required": False,
            },
        )

    def run_session(
        self, assets: DataFrame, postings: DataFrame, context: LoadContext
    ) -> None:
        """Load one batch of each extract through all four tables.

        A failed load blocks its downstream tables. Rerunning the session skips the loads that
        already succeeded.
        """

        def load_dimension() -> None:
            self.asset_stage.run(assets, context)
            self.assets.run(partial(self.asset_stage.read_for, context), context)

        run_concurrently(
            self.spark,
            load_dimension,
            partial(self.posting_stage.run, postings, context),
        )
        self.postings.run(partial(self.posting_stage.read_for, context), context)

    def live_postings(self) -> DataFrame:
        """Join each current posting to the asset version it references."""
        versions = self.assets.read().selectExpr(
            "asset_key", *ASSET_KEY, "dw_version AS asset_version", "model_id"
        )
        postings = self.postings.current().select("posting_id", "amount", "asset_key")
        return spread_join(postings, versions, ["asset_key"]).drop("asset_key")


def run_warehouse_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every batch into the ``AssetMart`` and return its current postings."""
    inputs = Inputs(spark, data_dir)
    series = inputs.series().with_settings(read_at=None)
    mart = AssetMart(create_warehouse(spark))
    with (
        landed_batches(
            inputs["asset_extracts"], series, mart.asset_stage.spec
        ) as asset_batches,
        landed_batches(
            inputs["posting_extracts"], series, mart.posting_stage.spec
        ) as posting_batches,
    ):
        for (assets, context), (postings, _) in zip(asset_batches, posting_batches):
            mart.run_session(assets, postings, context)
    return mart.live_postings()


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the asset history and return a per-batch row count audit from the load log."""
    feed = Feed(spark, data_dir, "asset_extracts")
    loader = feed.loader(
        "domain_history",
        "domain.asset",
        columns=f"{ASSET_COLUMNS}, asset_name string, model_id bigint, site_id bigint",
        surrogate_key="asset_sk",
        statistics=False,
    )
    feed.load(loader)
    metric_names = (
        "rejected",
        "read",
        "new",
        "updated",
        "skipped",
        "deleted",
        "written",
    )
    return feed.warehouse.log.outcomes(loader.spec.name).selectExpr(
        "effective_at AS batch_at",
        "session_no",
        "package_name",
        "status",
        "counts.rows_accepted + counts.rows_rejected AS rows_delivered",
        *[f"counts.rows_{name} AS rows_{name}" for name in metric_names],
    )


def publish_checked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge raw model batches, rejecting empty snapshots and batches with null or duplicate keys.

    Returns each batch's validation results and the published row count and price total after it.
    """
    feed = Feed(spark, data_dir, "model_extracts", read_at=None)
    loader = feed.loader(
        "fact",
        "core.model",
        columns="model_id bigint, list_price decimal(12,2)",
        newest_by=(),
        row_limits=RowLimits(lower=1),
        control_totals=["list_price"],
    )
    feed.load(loader, keep_going=True)
    return feed.warehouse.log.outcomes(loader.spec.name).selectExpr(
        "effective_at AS batch_at",
        "status",
        "counts.rows_read AS rows_read",
        "counts.null_keys AS null_keys",
        "counts.rows_read - counts.null_keys - counts.keys_written AS surplus_rows",
        "coalesce(bigint(totals.live_rows), 0) AS live_rows",
        "CAST(coalesce(totals.live_list_price, '0') AS decimal(22,2)) AS live_price",
    )


def load_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submit an idempotent staging load twice and return its log; the second run is skipped."""
    warehouse = create_warehouse(spark)
    loader = loader_for(
        "stage",
        warehouse,
        "stage.site",
        columns=SITE_SPEC.columns,
        keys=SITE_SPEC.keys,
        newest_by=LANDING_ORDER,
    )
    loader.run_all(
        2 * [Batch(Inputs(spark, data_dir)["site_stage"], create_manual_context())]
    )
    return warehouse.log.entries().selectExpr(
        "entry_no", "status", "counts.rows_written"
    )


class SimulatedFailure(Exception):
    """Raised to interrupt a load when testing crash recovery."""


def restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a crash in the first Full load of links before it publishes, then restart twice.

    Each attempt starts from the first batch with a new loader that has only the persisted state.
    Returns the status of each batch processed per attempt and the table's row counts after it.
    """
    feed = Feed(spark, data_dir, "link_extracts")
    columns = f"{LINK_KEY_COLUMNS}, share_pct decimal(5,2)"
    spec = TableSpec(
        "store.link", columns, LINK_KEY, "link_key", newest_by=LANDING_ORDER
    )

    def fail_first_full_load(context: LoadContext, written_df: DataFrame) -> None:
        if context.effective_at in feed.series.full_loads().times[:1]:
            raise SimulatedFailure(
                f"session {context.session_no} was stopped before publishing"
            )

    outcomes = []
    with landed_batches(feed.rows, feed.series, spec) as batches:
        for attempt, failure_hook in enumerate([fail_first_full_load, None, None], 1):
            loader = HistoryLoader(
                Warehouse(spark, feed.warehouse.root.path), spec, failure_hook
            )
            for batch_df, context in batches:
                status = Status.FAILED
                with suppress(SimulatedFailure):
                    status = loader.run(batch_df, context).status
                counts = loader.row_counts()
                version_counts = sum(counts.values()), counts[CURRENT]
                outcomes.append(
                    (attempt, context.effective_at, status, *version_counts)
                )
                if status is Status.FAILED:
                    break
    return create_control_table(
        spark,
        outcomes,
        """attempt int, batch_at timestamp_ntz, outcome string, stored_versions bigint,
        open_versions bigint""",
    )


def replay_late_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover from the last Full batch of assets arriving after all the others.

    The backdated load rolls back the table pair and makes later loads eligible to run again, so
    rerunning the series replays only those. The result matches loading every batch in order.
    """
    feed = Feed(spark, data_dir, "asset_extracts")
    loader = feed.loader(
        "transactions",
        "domain.asset",
        columns=f"{ASSET_COLUMNS}, model_id bigint, site_id bigint",
        surrogate_key="asset_sk",
        statistics=False,
    )
    late_batch_times = feed.series.full_loads().times[-1:]
    with landed_batches(feed.rows, feed.series, loader.spec) as batches:
        loader.run_all(
            batch
            for batch in batches
            if batch.context.effective_at not in late_batch_times
        )
        loader.run_all(batches)
    return format_report(
        loader.pair().stacked(), *loader.spec.declared.names, *PAIR_COLUMN_NAMES
    )
