"""Loader for legacy SCD Type 2 tables whose history may be inconsistent."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varve.context import LoadContext
from varve.layout import AUDIT_SCHEMA, VALIDITY_SCHEMA
from varve.loaders.base import StagedLoad, Loader
from varve.operators.changes import (
    build_change_set,
    expire_changed_versions,
    build_new_versions,
)
from varve.operators.checks import (
    BATCH_CHECKS,
    HISTORY_CHECKS,
    compute_batch_metrics,
    compute_history_metrics,
)
from varve.operators.columns import with_audit_columns
from varve.operators.history import roll_back_to
from varve.operators.rows import delete_where, union_by_name
from varve.operators.surrogate_keys import deterministic_key
from varve.operators.unknown_member import has_reserved_key
from varve.session import run_concurrently
from varve.sources.scratch import store
from varve.sources.table import Snapshot
from varve.sources.warehouse import Warehouse
from varve.spec import TableSpec


class LegacyHistoryLoader(Loader):
    """Extends the history in ``legacy_df`` without assuming it is valid or modifying the original.

    A key may have multiple current rows, overlapping intervals or duplicate versions, so every load
    reads, rewrites and validates the full table. Once the history is consistent, use
    ``HistoryLoader.adopt`` to migrate it to the much cheaper incremental layout.

    Args:
        backdated: Whether each load first rolls back history from its effective time onward.
    """

    bookkeeping = f"{VALIDITY_SCHEMA}, dw_hash string, {AUDIT_SCHEMA}"
    default_severities = {**BATCH_CHECKS, **HISTORY_CHECKS}

    def __init__(
        self,
        warehouse: Warehouse,
        spec: TableSpec,
        legacy_df: DataFrame,
        backdated: bool = False,
    ):
        super().__init__(warehouse, spec)
        self.inherited = legacy_df
        self.backdated = backdated

    def _applied(self, context: LoadContext, base: Snapshot) -> LoadContext:
        return context

    def _write(
        self, batch_df: DataFrame, context: LoadContext, base: Snapshot
    ) -> StagedLoad:
        business_keys = self.spec.keys
        surrogate_key = self.spec.surrogate_key
        if base.load:
            history_df = self.table.read(snapshot=base)
        else:
            history_df = self.inherited
            base = self._above_keys_of(self.inherited, base)
        if self.backdated:
            history_df = roll_back_to(
                history_df, context.effective_at, surrogate_key, context.open_end
            )

        staged_df = self._staged(batch_df)
        changes = store(self._changes(staged_df, history_df, context))
        row_hash = self._row_hash(
            {name: F.col(name) for name in self.spec.declared.names}, context
        )
        new_versions_df = with_audit_columns(
            build_new_versions(changes.rows, context), context
        ).withColumns(
            {
                surrogate_key: deterministic_key(business_keys, base.highest_key),
                "dw_hash": row_hash,
            }
        )
        existing_df = expire_changed_versions(
            history_df, changes.rows, business_keys, context.effective_at
        )
        snapshot = self.table.write(
            union_by_name([existing_df, new_versions_df]), base, key=surrogate_key
        )
        changes.discard()

        written_df = self.table.read(snapshot=snapshot)
        batch_metrics, history_metrics = run_concurrently(
            self.spark,
            lambda: compute_batch_metrics(
                staged_df,
                written_df.filter("dw_is_current"),
                business_keys,
                surrogate_key,
            ),
            lambda: compute_history_metrics(
                written_df, business_keys, surrogate_key, context.effective_at
            ),
        )
        return StagedLoad(
            snapshot,
            batch_metrics | {check: history_metrics[check] for check in HISTORY_CHECKS},
        )

    def _changes(
        self, staged_df: DataFrame, history_df: DataFrame, context: LoadContext
    ) -> DataFrame:
        spec = self.spec
        if spec.unknown_member:
            history_df = delete_where(history_df, has_reserved_key(spec))
        changes_df = build_change_set(
            staged_df,
            history_df,
            spec.keys,
            spec.surrogate_key,
            spec.tracked,
            context.load_type,
        )
        return changes_df.filter("dw_row_change_type != 'Skip'")
