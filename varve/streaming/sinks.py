"""Loaders whose result does not depend on the order in which rows arrive."""

from abc import abstractmethod
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varve.context import LoadContext
from varve.functions.names import any_null, quoted
from varve.layout import AUDIT_SCHEMA, VALIDITY_SCHEMA
from varve.loaders.base import StagedLoad, Loader
from varve.loaders.keyed import KeyedLoader, changed, stored
from varve.operators.batches import (
    BatchSeries,
    deduplicate_per_batch,
    build_scd2_history,
)
from varve.operators.checks import HISTORY_CHECKS, compute_history_metrics
from varve.operators.columns import with_audit_columns
from varve.operators.log_reports import pair_attempt_statuses
from varve.operators.rows import union_by_name
from varve.operators.skew import NO_HOT_KEYS, hot_keys, spread_join
from varve.sources.scratch import store
from varve.sources.table import (
    ADDED,
    CURRENT,
    FILE_PATH_HASH,
    PART_COLUMN,
    QUARANTINE,
    REPLACED,
    Snapshot,
)
from varve.sources.warehouse import Warehouse
from varve.spec import TableSpec


class AppendLoader(Loader):
    """Loads an append-only table, deduplicating by key. Rows that share a key must be identical.

    Args:
        required: Columns that must be non-null; otherwise the row goes to the ``QUARANTINE`` part.
            ``CURRENT`` and ``QUARANTINE`` are published atomically, so each row is in exactly one.
    """

    default_severities = {}

    def __init__(
        self, warehouse: Warehouse, spec: TableSpec, required: Sequence[str] = ()
    ):
        super().__init__(warehouse, spec)
        self.required = required

    def _write(
        self, batch: DataFrame, context: LoadContext, base: Snapshot
    ) -> StagedLoad:
        keys = list(self.spec.keys)
        # Rows with a null key column are duplicates only if all their value columns also match.
        null_key_values = F.when(any_null(keys), F.struct(*self.spec.values))
        staged_df = self._staged(batch).withColumn("_content", null_key_values)
        output_df = with_audit_columns(
            staged_df.dropDuplicates([*keys, "_content"]), context
        )
        if base.row_count():
            # Keys such as landing numbers mostly increase, so a range filter prunes most files.
            min_key, max_key = batch.agg(F.min(keys[0]), F.max(keys[0])).first()
            existing_df = self.table.read(snapshot=base).filter(
                F.col(keys[0]).between(min_key, max_key)
            )
            output_df = output_df.join(existing_df.select(*keys), keys, "left_anti")
        is_incomplete = any_null([*keys, *self.required])
        output_df = output_df.withColumn(
            PART_COLUMN, F.when(is_incomplete, QUARANTINE).otherwise(CURRENT)
        )
        parts = (CURRENT, QUARANTINE)
        draft = self.table.write(
            output_df, base, parts, keep=parts, cluster_by=self.spec.cluster_by
        )
        return StagedLoad(draft, {"rows_new": draft.row_count() - base.row_count()})


class NewestRowLoader(KeyedLoader):
    """Upserts the latest row per key, ordered by ``newest_by``; those columns must be stored.

    A late-arriving row never overwrites a newer one. Rows added and replaced by the last load are
    also stored separately, so totals can be updated incrementally without scanning the table.
    """

    transient = (ADDED, REPLACED)

    def last_changes(self) -> DataFrame:
        """Return the rows that the last load added (``sign`` 1) and replaced (``sign`` -1)."""
        snapshot = self.table.latest()
        return union_by_name(
            self.table.read(part, snapshot=snapshot).withColumn("sign", F.lit(sign))
            for part, sign in ((ADDED, 1), (REPLACED, -1))
        )

    def _compared(self, prefix: str) -> str:
        return f"struct({', '.join(prefix + quoted(name) for name in self.spec.newest_by)})"

    def _is_unchanged(self, staged: Column, current: Column) -> Column:
        return staged <= current

    def _next_rows(self) -> dict[str, Column]:
        upserted_row = F.when(changed("New", "Update"), self._new_row())
        return {
            CURRENT: upserted_row.otherwise(stored(CURRENT)),
            ADDED: upserted_row,
            REPLACED: F.when(changed("Update"), stored(CURRENT)),
        }


class TotalsLoader(Loader):
    """Applies a batch of signed deltas to the stored totals for each key.

    The first value column holds the row count for a total; a key is dropped when it reaches zero.
    """

    default_severities = {}

    def _write(
        self, batch: DataFrame, context: LoadContext, base: Snapshot
    ) -> StagedLoad:
        spec = self.spec
        sums = [
            F.sum(name).cast(spec.declared[name].dataType).alias(name)
            for name in spec.values
        ]
        totals_df = (
            union_by_name([self.table.read(snapshot=base), batch])
            .groupBy(*spec.keys)
            .agg(*sums)
        )
        output_df = with_audit_columns(
            totals_df.filter(F.col(spec.values[0]) != 0), context
        )
        draft = self.table.write(output_df, base)
        return StagedLoad(draft, {"rows_written": draft.row_count()})


class RebuildLoader(Loader):
    """Rebuilds a key's rows from its events, since a late-arriving event can change any of them.

    Events are appended to a separate table. Each batch recomputes only the affected keys and
    rewrites only the files that contain them. If the events are clustered by the first key column,
    events outside the batch's range for that column are skipped on read.
    """

    default_severities = {}

    def __init__(
        self, warehouse: Warehouse, spec: TableSpec, events_loader: AppendLoader
    ):
        super().__init__(warehouse, spec)
        self.events = events_loader

    @abstractmethod
    def _derive(self, events_df: DataFrame) -> DataFrame:
        """Derive the output rows for the keys in ``events_df``."""

    def _figures(self, df: DataFrame, context: LoadContext) -> dict[str, int]:
        """Compute the data quality metrics over the entire draft snapshot."""
        return {}

    def _screen(self, source: DataFrame) -> DataFrame:
        return source

    def _accepted(self, validated_df: DataFrame) -> DataFrame:
        return validated_df

    def _write(
        self, batch: DataFrame, context: LoadContext, base: Snapshot
    ) -> StagedLoad:
        self.events.run(batch, context)
        keys = self.spec.keys
        first_key = quoted(self.spec.keys[0])
        batch_keys = store(
            batch.select(*keys).distinct(),
            low=f"min({first_key})",
            high=f"max({first_key})",
        )
        in_key_range = F.col(first_key).between(
            batch_keys.figures["low"], batch_keys.figures["high"]
        )
        events_df = self.events.table.read(CURRENT).filter(in_key_range)
        existing_df = (
            self.table.read(snapshot=base)
            .filter(in_key_range)
            .withColumn("_file", F.expr(FILE_PATH_HASH))
        )
        with batch_keys as batch_keys_df:
            join_batch_keys = partial(
                spread_join,
                right=batch_keys_df,
                keys=keys,
                hot=hot_keys(events_df, keys),
            )
            path_hashes = (
                join_batch_keys(existing_df, how="left_semi")
                .select("_file")
                .distinct()
                .collect()
            )
            affected_files = self.table.tagged_files(
                base.paths(), [path_hash for (path_hash,) in path_hashes]
            )
            rebuilt_df = with_audit_columns(
                self._derive(join_batch_keys(events_df, how="left_semi")), context
            )
            output_df = union_by_name(
                [
                    join_batch_keys(self.table.scan(affected_files), how="left_anti"),
                    rebuilt_df,
                ]
            )
            draft = self.table.write(
                output_df.hint("rebalance"),
                base,
                keep=[CURRENT],
                replaced=affected_files,
            )
        metrics = self._figures(self.table.read(snapshot=draft), context)
        return StagedLoad(draft, {"rows_written": draft.row_count(), **metrics})


class LateArrivingHistoryLoader(RebuildLoader):
    """Loads an SCD Type 2 table where each row takes effect at its ``batch_at``, even if it arrives late."""

    bookkeeping = f"{VALIDITY_SCHEMA}, {AUDIT_SCHEMA}"
    default_severities = HISTORY_CHECKS

    def _derive(self, events_df: DataFrame) -> DataFrame:
        spec = self.spec
        deduplicated_df = deduplicate_per_batch(
            events_df, spec.keys, spec.newest_by, spec.values
        )
        return build_scd2_history(
            deduplicated_df, spec.keys, spec.tracked, BatchSeries([])
        )

    def _figures(self, df: DataFrame, context: LoadContext) -> dict[str, int]:
        effective_at = context.effective_at
        metrics = compute_history_metrics(
            df, self.spec.keys, "dw_version", effective_at, NO_HOT_KEYS
        )
        return {check: metrics[check] for check in HISTORY_CHECKS}


class AttemptsLoader(RebuildLoader):
    """Builds a table of load attempts from a log, pairing each attempt with the next entry."""

    def _derive(self, events_df: DataFrame) -> DataFrame:
        return pair_attempt_statuses(events_df)
