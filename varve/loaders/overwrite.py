"""Loaders for unversioned tables with one current row per key: SCD Type 1 dimensions and facts."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from varve.context import LoadContext
from varve.layout import AUDIT_SCHEMA
from varve.loaders.base import LoadRefused
from varve.loaders.keyed import (
    KeyedLoader,
    replace_fields,
    changed,
    generate_surrogate_key,
    get_load_parameter,
    build_audit_columns,
    stored,
)
from varve.operators.checks import BATCH_CHECKS
from varve.sources.table import CURRENT, Snapshot
from varve.spec import Severity

DELETED = "deleted"
DELETED_BEFORE_RETURN = "deleted_before_return"
CLOCK_TOLERANCE = timedelta(seconds=1)


class Type1Loader(KeyedLoader):
    """A dimension that is overwritten in place. A key keeps its surrogate key for good.

    ``row_change_type`` is ``I`` after the insert, ``U`` after a change or a return, and ``D``
    while Full batches lack the key.
    """

    bookkeeping = f"row_change_type string, dw_hash string, {AUDIT_SCHEMA}"
    rewritten = (CURRENT, DELETED)
    default_severities = {
        **BATCH_CHECKS,
        "row_limits": Severity.WARNING,
        "deleted_key": Severity.WARNING,
    }

    def _next_rows(self) -> dict[str, Column]:
        existing_row = F.coalesce(stored(CURRENT), stored(DELETED))
        key = self.spec.surrogate_key
        key_override = (
            {key: F.coalesce(existing_row[key], generate_surrogate_key())}
            if key
            else {}
        )
        upserted_row = self._new_row(
            row_change_type=F.nvl2(existing_row, F.lit("U"), F.lit("I")), **key_override
        )
        deleted_row = replace_fields(
            stored(CURRENT), row_change_type=F.lit("D"), **build_audit_columns()
        )
        return {
            CURRENT: F.when(changed("New", "Update"), upserted_row).when(
                ~changed("Delete"), stored(CURRENT)
            ),
            DELETED: F.when(changed("Delete"), deleted_row).when(
                ~changed("New"), stored(DELETED)
            ),
        }

    def _unknown_bookkeeping(self) -> dict[str, Column]:
        return {"row_change_type": F.lit("I")}

    def _more_figures(self, draft: Snapshot, context: LoadContext) -> dict[str, int]:
        return {"deleted_key": self.table.read(DELETED, snapshot=draft).count()}


class FactLoader(KeyedLoader):
    """An incremental fact. A changed row is replaced under a new surrogate key.

    A row that a Full batch lacks is flagged ``dw_is_deleted`` and never changed again, so a key
    that returns is inserted beside it. A batch whose sources were not read at its effective time
    is refused, since it would refer to the wrong dimension versions.
    """

    bookkeeping = f"dw_is_deleted boolean, dw_hash string, {AUDIT_SCHEMA}"
    rewritten = (CURRENT, DELETED)
    appended = (DELETED_BEFORE_RETURN,)

    def _guard(self, context: LoadContext) -> None:
        super()._guard(context)
        read_at = (context.read_at or context.effective_at).replace(microsecond=0)
        if abs(read_at - context.effective_at) > CLOCK_TOLERANCE:
            raise LoadRefused(
                f"it was read at {read_at} but takes effect at {context.effective_at}"
            )

    def _next_rows(self) -> dict[str, Column]:
        should_write = changed("New", "Update") | (
            changed("Skip") & get_load_parameter("reload_unchanged")
        )
        upserted_row = self._new_row(dw_is_deleted=F.lit(False))
        deleted_row = replace_fields(stored(CURRENT), dw_is_deleted=F.lit(True))
        return {
            CURRENT: F.when(should_write, upserted_row).when(
                ~changed("Delete"), stored(CURRENT)
            ),
            DELETED: F.when(changed("Delete"), deleted_row).when(
                ~changed("New"), stored(DELETED)
            ),
            DELETED_BEFORE_RETURN: F.when(changed("New"), stored(DELETED)),
        }
