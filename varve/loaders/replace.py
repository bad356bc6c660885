"""Full-overwrite loaders for staging tables, rebuilt facts and static dimensions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varve.context import LoadContext
from varve.layout import AUDIT_SCHEMA
from varve.loaders.base import StagedLoad, LoadRefused, get_load_context
from varve.loaders.keyed import KeyedLoader, changed, stored
from varve.operators.checks import compute_batch_metrics
from varve.operators.rows import with_reject_reason, rejected
from varve.operators.skew import spread_join
from varve.sources.table import CURRENT, Snapshot


class ReplaceLoader(KeyedLoader):
    """Overwrites the whole table with each batch. The previous snapshot remains readable."""

    in_key_order = False

    def previous(self) -> DataFrame:
        """Read the table as it was before the latest load."""
        return self.table.read(snapshot=self.table.previous())

    def read_for(self, context: LoadContext) -> DataFrame:
        """Read the table as the source for a downstream step in the same session.

        Raises ``LoadRefused`` if it holds another session's rows, e.g. after an out-of-order rerun.
        """
        snapshot = self.table.latest()
        if not snapshot.load or get_load_context(snapshot).identity != context.identity:
            raise LoadRefused(
                f"{self.spec.name} does not hold session {context.session_no}"
            )
        return self.table.read(snapshot=snapshot)

    def _next_rows(self) -> dict[str, Column]:
        return {
            CURRENT: F.when(changed("New"), self._new_row()).otherwise(stored(CURRENT))
        }

    def _write(
        self, batch: DataFrame, context: LoadContext, base: Snapshot
    ) -> StagedLoad:
        empty_base = Snapshot(highest_key=base.highest_key, number=base.number)
        return super()._write(batch, context, empty_base)


class StaticLoader(ReplaceLoader):
    """Populates the table from the first non-empty batch. Later batches are only validated.

    A later batch fails if it contains a key that is not in the table; those rows are quarantined
    as ``not_stored``. Changed and missing rows pass validation.
    """

    bookkeeping = f"dw_hash string, {AUDIT_SCHEMA}"

    def _write(
        self, batch: DataFrame, context: LoadContext, base: Snapshot
    ) -> StagedLoad:
        if not self._is_filled(base):
            return super()._write(batch, context, base)
        staged_df = self._staged(batch)
        current_df = self.table.read(snapshot=base)
        metrics = compute_batch_metrics(
            staged_df, current_df, self.spec.keys, self.spec.surrogate_key
        )
        return StagedLoad(base, metrics, base.load["totals"])

    def _set_aside(self, validated_df: DataFrame, base: Snapshot) -> DataFrame | None:
        if not self._is_filled(base):
            return super()._set_aside(validated_df, base)
        keys = self.spec.keys
        existing_keys_df = self.table.read(snapshot=base).select(
            *keys, F.lit(True).alias("_held")
        )
        joined_df = spread_join(validated_df, existing_keys_df, keys)
        return rejected(
            with_reject_reason(joined_df, not_stored=F.isnull("_held"))
        ).drop("_held")

    def _is_filled(self, base: Snapshot) -> bool:
        return base.row_count() > bool(self.spec.unknown_member)
