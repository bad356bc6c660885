"""Second-precision SCD Type 2 loaders supporting backdated loads, backfills and history imports."""

from dataclasses import replace
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varve.context import LoadContext
from varve.functions.times import instant
from varve.layout import UNKNOWN_KEY
from varve.loaders.base import StagedLoad, LoadRefused, LoadResult, loaded_until
from varve.loaders.keyed import changed, stored
from varve.loaders.versioned import LAST_CLOSED, OLDER, VersionedLoader
from varve.operators.batches import (
    BatchSeries,
    count_changes_by_batch,
    deduplicate_per_batch,
    reconcile_batches,
    build_scd2_history,
)
from varve.operators.checks import BATCH_CHECKS, evaluate_checks, raise_if_fatal
from varve.operators.columns import build_audit_columns, cast_to
from varve.operators.history import roll_back_to
from varve.operators.ordered import Lead, OrderedGroups
from varve.operators.pairs import HISTORY_ONLY_COLUMNS, HistoryPair, PointInTimeView
from varve.operators.rows import union_by_name
from varve.operators.skew import NO_HOT_KEYS, FrequentKeys, hot_keys
from varve.operators.surrogate_keys import deterministic_key, batch_ordered_key
from varve.operators.unknown_member import with_true_unknown_member
from varve.session import run_concurrently
from varve.sources.logs import Status
from varve.sources.table import CURRENT, PART_COLUMN, Snapshot
from varve.sources.views import register_point_in_time_view


class HistoryLoader(VersionedLoader):
    """Maintains SCD Type 2 history in a single table.

    A batch effective at or before the last load is *backdated*: all history from its effective
    time onward is rolled back first, and the affected loads are marked ready to rerun. A batch with
    no explicit date is never backdated; it takes effect at least one second after the last load.
    """

    def adopt(self, history_df: DataFrame, context: LoadContext) -> LoadResult:
        """Overwrite the table with externally built history as the baseline for later batches.

        ``history_df`` must have the declared and validity columns and be complete up to the
        context's effective time. Surrogate keys, hashes, audit columns and the unknown member are
        added if missing. Like any load, the import is logged, idempotent, and published only if it
        passes the history checks.

        Raises:
            LoadRefused: The table is already loaded past the context's effective time.
        """
        result = self._once(context, partial(self._adopt, history_df, context))
        self._refresh_statistics()
        return result

    def backfill(self, extract_df: DataFrame, series: BatchSeries) -> LoadResult:
        """Backfill a new table from all batches in ``extract_df`` at once, as if loaded in order.

        The cost does not grow with the number of batches. Each batch has its own checks, audit
        values, rejects and log entry. History checks run with the last batch, whose result is
        returned. If any batch fails, nothing is published. Rerunning a completed backfill skips it.

        Raises:
            LoadRefused: Another load has populated the table, so facts may reference its keys.
        """
        if not self.spec.newest_by:
            raise ValueError(f"{self.spec.name} needs newest_by to be backfilled")
        if not series.contexts:
            return LoadResult(Status.SKIPPED)
        result = self._once(
            series.contexts[-1], partial(self._backfill, extract_df, series)
        )
        self._refresh_statistics()
        return result

    def _adopt(
        self, history_df: DataFrame, context: LoadContext, attempt: int, log_entry: dict
    ) -> LoadResult:
        business_keys = self.spec.keys
        surrogate_key = self.spec.surrogate_key
        base = self.table.latest()
        if context.effective_at < loaded_until(base):
            raise LoadRefused(f"the table is loaded up to {loaded_until(base)} already")
        history_df = cast_to(history_df, self.spec.declared)
        skewed_keys = hot_keys(history_df, business_keys)
        if has_surrogate_key := surrogate_key in history_df.columns:
            base = self._above_keys_of(history_df, base)
        if surrogate_key:
            new_key = deterministic_key(
                [*business_keys, "dw_version"], base.highest_key
            )
            history_df = history_df.withColumn(
                surrogate_key,
                F.coalesce(surrogate_key, new_key) if has_surrogate_key else new_key,
            )
        snapshot = self._write_whole(
            self._completed(history_df, context), base, skewed_keys
        )
        metrics = self._more_figures(snapshot, context)
        checks = evaluate_checks(
            metrics, {check: self.severities[check] for check in metrics}
        )
        return self._conclude(
            StagedLoad(snapshot, metrics), checks, context, base, attempt, log_entry
        )

    def _backfill(
        self, extract_df: DataFrame, series: BatchSeries, attempt: int, log_entry: dict
    ) -> LoadResult:
        spec, base, (*earlier_contexts, last_context) = (
            self.spec,
            self.table.latest(),
            series,
        )
        if base.load:
            raise LoadRefused(f"the table is loaded up to {loaded_until(base)} already")
        for context in series:
            self._guard(context)
        validated_df = self._screen(extract_df.filter(series.holds()))
        rejected_df = self._set_aside(validated_df, base)
        session_no = series.value_of("session_no")
        accepted_df = self._accepted(validated_df)
        snapshot, _ = run_concurrently(
            self.spark,
            lambda: self._write_whole(
                self._versions_of(accepted_df, series), base, NO_HOT_KEYS
            ),
            lambda: self._write_rejects(
                rejected_df, session_no, self._new_rejects(), log_entry
            ),
        )

        written_df = self.table.read(snapshot=snapshot)
        is_unknown = (
            F.col(spec.surrogate_key) == UNKNOWN_KEY if spec.unknown_member else "false"
        )
        batch_metrics, changes_by_batch, history_metrics, unknown_count = (
            run_concurrently(
                self.spark,
                lambda: reconcile_batches(
                    accepted_df, rejected_df, written_df, spec.keys, series
                ),
                lambda: count_changes_by_batch(
                    self._without_unknown(written_df), series
                ),
                lambda: self._more_figures(snapshot, last_context),
                written_df.filter(is_unknown).count,
            )
        )
        for counts, change_counts in zip(batch_metrics, changes_by_batch):
            skipped_count = (
                counts["rows_read"]
                - change_counts["rows_new"]
                - change_counts["rows_updated"]
            )
            counts.update(change_counts, rows_skipped=skipped_count)
        batch_severities = {check: self.severities[check] for check in BATCH_CHECKS}
        outcomes = []
        for context, counts in zip(earlier_contexts, batch_metrics):
            checks = evaluate_checks(
                counts, batch_severities, spec.row_limits.bounds(context.load_type)
            )
            raise_if_fatal(checks)
            outcomes.append(
                {"settings": context.settings, "counts": counts, "checks": checks}
            )

        metrics = batch_metrics[-1] | history_metrics | {"unknown_rows": unknown_count}
        checks = evaluate_checks(
            metrics, self.severities, spec.row_limits.bounds(last_context.load_type)
        )
        result = self._conclude(
            StagedLoad(snapshot, metrics),
            checks,
            last_context,
            base,
            attempt,
            log_entry,
        )
        for context, outcome in zip(earlier_contexts, outcomes):
            self.log.append(spec.name, context, Status.SUCCEEDED, **log_entry | outcome)
        return result

    def _versions_of(self, df: DataFrame, series: BatchSeries) -> DataFrame:
        """Build a series' versions, each with its originating batch's key order and audit values."""
        spec = self.spec
        first_context = series.contexts[0]
        deduplicated_df = deduplicate_per_batch(
            df, spec.keys, spec.newest_by, spec.values
        )
        batch_at = F.greatest("dw_start_date", instant(first_context.effective_at))
        history_df = build_scd2_history(
            deduplicated_df, spec.keys, spec.tracked, series
        )
        batch_columns = {
            f"dw_{name}": series.value_of(name)
            for name in ("session_no", "package_name")
        }
        if spec.surrogate_key:
            batch_columns[spec.surrogate_key] = batch_ordered_key(
                deduplicated_df, spec.keys, "batch_at"
            )
        return self._completed(
            history_df.withColumn("batch_at", batch_at).withColumns(batch_columns),
            first_context,
        )

    def _applied(self, context: LoadContext, base: Snapshot) -> LoadContext:
        if context.takes_effect_now:
            min_effective_at = loaded_until(base) + timedelta(seconds=1)
            context = replace(
                context, effective_at=max(context.effective_at, min_effective_at)
            )
        return super()._applied(context, base)

    def _write(
        self, batch_df: DataFrame, context: LoadContext, base: Snapshot
    ) -> StagedLoad:
        if context.effective_at <= loaded_until(base):
            history_df = self.table.read(snapshot=base)
            surrogate_key = self.spec.surrogate_key
            rolled_back_df = roll_back_to(
                history_df, context.effective_at, surrogate_key, context.open_end
            )
            base = self._write_whole(rolled_back_df, base)
        return super()._write(batch_df, context, base)

    def _publish(
        self, snapshot: Snapshot, context: LoadContext, base: Snapshot
    ) -> None:
        # Reset rolled-back loads before publishing: rerunning one is safe, but skipping one is not.
        if context.effective_at <= loaded_until(base):
            reason = f"undone by the back-dated session {context.session_no}"
            for affected_context in self.log.succeeded_since(
                self.spec.name, context.effective_at
            ):
                if affected_context.identity != context.identity:
                    self.log.append(
                        self.spec.name, affected_context, Status.READY, message=reason
                    )
        super()._publish(snapshot, context, base)

    def _is_last_closed(self, next_is_current: Column) -> Column:
        """Test if an expired row belongs in ``LAST_CLOSED``, given its successor's current flag."""
        return next_is_current.isNull()

    def _in_parts(
        self, history_df: DataFrame, hot: FrequentKeys | None = None
    ) -> DataFrame:
        """Assign each row of a complete history to its storage partition."""
        ordered_versions = OrderedGroups(
            history_df, self.spec.keys, ["dw_version"], hot
        )
        lead_df = ordered_versions.scan(
            history_df, _next_is_current=Lead("dw_is_current")
        )
        is_last_closed = self._is_last_closed(F.col("_next_is_current"))
        partition = F.when(F.col("dw_is_current"), CURRENT).when(
            is_last_closed, LAST_CLOSED
        )
        return lead_df.withColumn(PART_COLUMN, partition.otherwise(OLDER))

    def _write_whole(
        self, history_df: DataFrame, base: Snapshot, hot: FrequentKeys | None = None
    ) -> Snapshot:
        """Rewrite all partitions of the table."""
        output_df = self._in_parts(history_df, hot)
        partitions = (*self.rewritten, *self.appended)
        surrogate_key = self.spec.surrogate_key
        cluster_by = self.spec.cluster_by
        return self.table.write(
            output_df, base, partitions, key=surrogate_key, cluster_by=cluster_by
        )

    def _completed(self, history_df: DataFrame, context: LoadContext) -> DataFrame:
        spec = self.spec
        row_hash = self._row_hash(
            {name: F.col(name) for name in spec.declared.names}, context
        )
        defaults = {"dw_hash": row_hash, **build_audit_columns(context)}
        missing_columns = [
            name for name in self.schema.names if name not in history_df.columns
        ]
        df = history_df.withColumns(
            {name: defaults[name] for name in missing_columns if name in defaults}
        )
        df = df.select(*self.schema.names)
        return (
            with_true_unknown_member(df, spec, context) if spec.unknown_member else df
        )


class HistoryPairLoader(HistoryLoader):
    """Maintains SCD Type 2 history as a current table and a history table, published atomically.

    A version keeps its surrogate key when it moves to the history table. Each key's latest history
    row is stored in ``LAST_CLOSED``, from which ``dw_is_last_version`` is derived.
    """

    def pair(self) -> HistoryPair:
        """Return the current and history tables from the same snapshot."""
        read_partition = partial(self.table.read, snapshot=self.table.latest())
        history_df = union_by_name(
            read_partition(partition).withColumn(
                "dw_is_last_version", F.lit(partition == LAST_CLOSED)
            )
            for partition in (LAST_CLOSED, OLDER)
        )
        current_df = read_partition(CURRENT).drop(
            "dw_is_current", *HISTORY_ONLY_COLUMNS
        )
        return HistoryPair(current_df, history_df.drop("dw_is_current"))

    def create_view(self, name: str) -> PointInTimeView:
        """Register a point-in-time view over both tables that also reflects subsequent loads."""
        return register_point_in_time_view(self.table, name, self.spec.surrogate_key)

    def _next_rows(self) -> dict[str, Column]:
        should_expire = changed("Update", "Delete")
        return {
            CURRENT: self._next_current(),
            LAST_CLOSED: F.when(should_expire, self._closed()).otherwise(
                stored(LAST_CLOSED)
            ),
            OLDER: F.when(should_expire, stored(LAST_CLOSED)),
        }

    def _is_last_closed(self, next_is_current: Column) -> Column:
        return ~next_is_current.eqNullSafe(False)
