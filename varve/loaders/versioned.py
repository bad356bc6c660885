"""Shared versioning logic for SCD Type 2 tables.

A load can only change a key's latest versions, so only those are rewritten. Older versions are
appended once. Later loads read only their key and validity columns, and only to run checks.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varve.context import LoadContext
from varve.functions.times import subtract_one_second
from varve.layout import AUDIT_SCHEMA, VALIDITY_SCHEMA
from varve.loaders.base import loaded_until
from varve.loaders.keyed import (
    KeyedLoader,
    replace_fields,
    changed,
    get_load_parameter,
    stored,
)
from varve.operators.checks import (
    BATCH_CHECKS,
    HISTORY_CHECKS,
    CheckResult,
    evaluate_checks,
    compute_history_metrics,
)
from varve.operators.history import read_as_of
from varve.sources.table import CURRENT, Snapshot

LAST_CLOSED = "last_closed"
OLDER = "older"


class VersionedLoader(KeyedLoader):
    """Maintains the full version history of every key (SCD Type 2).

    A new, changed or reactivated key opens a new version at the load's effective time, and the
    version it replaces ends one second earlier. A key missing from a Full batch is closed and
    soft-deleted; that version stays in ``LAST_CLOSED`` so versioning can resume on reactivation.
    """

    bookkeeping = f"{VALIDITY_SCHEMA}, dw_hash string, {AUDIT_SCHEMA}"
    rewritten = (CURRENT, LAST_CLOSED)
    appended = (OLDER,)
    default_severities = {**BATCH_CHECKS, **HISTORY_CHECKS}

    def as_of(self, timestamp: datetime) -> DataFrame:
        """Return the versions valid at ``timestamp``: the current ones from the latest load on."""
        snapshot = self.table.latest()
        parts = [CURRENT] if timestamp >= loaded_until(snapshot) else []
        df = self._from_files(self.table.read(*parts, snapshot=snapshot))
        return self._to_files(read_as_of(df, timestamp))

    def verify(self, timestamp: datetime) -> list[CheckResult]:
        """Run the history checks on the published table, as each load does on its draft."""
        metrics = self._history_figures(self.table.latest(), timestamp)
        return evaluate_checks(
            metrics, {check: self.severities[check] for check in HISTORY_CHECKS}
        )

    def _next_rows(self) -> dict[str, Column]:
        closed_row = self._closed()
        is_new = changed("New")
        return {
            CURRENT: self._next_current(),
            LAST_CLOSED: F.when(changed("Delete"), closed_row).when(
                ~is_new, stored(LAST_CLOSED)
            ),
            OLDER: F.when(changed("Update"), closed_row).when(
                is_new, self._before_return()
            ),
        }

    def _next_current(self) -> Column:
        last_version = F.coalesce(stored(CURRENT), stored(LAST_CLOSED))["dw_version"]
        new_row = self._new_row(
            dw_version=F.coalesce(last_version, F.lit(0)) + 1,
            dw_start_date=F.nvl2(
                last_version, get_load_parameter("effective_at"), self._first_start()
            ),
            dw_end_date=get_load_parameter("open_end"),
            dw_is_current=F.lit(True),
            dw_is_deleted=F.lit(False),
        )
        return F.when(changed("New", "Update"), new_row).when(
            ~changed("Delete"), stored(CURRENT)
        )

    def _first_start(self) -> Column:
        """Return the start timestamp for a key's first version."""
        initial_start = F.when(
            get_load_parameter("is_initial"), get_load_parameter("start_of_time")
        )
        return initial_start.otherwise(get_load_parameter("effective_at"))

    def _closed(self) -> Column:
        """Return the key's current version as closed by this load."""
        return replace_fields(
            stored(CURRENT),
            dw_end_date=self._closing_time(),
            dw_is_current=F.lit(False),
            dw_is_deleted=changed("Delete"),
        )

    def _closing_time(self) -> Column:
        return subtract_one_second(get_load_parameter("effective_at"))

    def _before_return(self) -> Column:
        """Return the previously deleted version of a reactivated key."""
        return stored(LAST_CLOSED)

    def _more_figures(self, draft: Snapshot, context: LoadContext) -> dict[str, int]:
        return self._history_figures(draft, self._effective_at(context))

    def _history_figures(
        self, snapshot: Snapshot, timestamp: datetime
    ) -> dict[str, int]:
        df = self._from_files(self.table.read(snapshot=snapshot))
        tie_breaker = self.spec.surrogate_key or "dw_version"
        metrics = compute_history_metrics(df, self.spec.keys, tie_breaker, timestamp)
        return {check: metrics[check] for check in HISTORY_CHECKS}
