"""Giving the rows of one table the surrogate key of their parent's version in another."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varve.context import LoadContext
from varve.functions.names import any_null
from varve.layout import UNKNOWN_KEY
from varve.loaders.base import LoadRefused, loaded_until
from varve.operators.history import read_as_of, with_validity_columns
from varve.operators.narrowing import BatchKeyFilter
from varve.operators.rows import with_reject_reason
from varve.operators.skew import spread_join
from varve.sources.scratch import MaterializedRows, store
from varve.sources.table import CURRENT
from varve.sources.warehouse import Warehouse


@dataclass(frozen=True)
class ParentLookup:
    """Joins a batch to its parent table on the business key, as of the batch's effective time.

    Attributes:
        table: Name of the parent history table in the same warehouse.
        surrogate_key: The parent's surrogate key column, added to the batch under the same name.
        copied: Additional parent columns to include, mapped to their output names.
        required: Whether to reject unmatched rows as orphans. If false, they reference the
            unknown member, as in a fact table.
    """

    warehouse: Warehouse
    table: str
    surrogate_key: str
    copied: Mapping[str, str] = field(default_factory=dict)
    required: bool = True

    def __call__(self, rows: DataFrame, context: LoadContext) -> MaterializedRows:
        if not (parent := self.warehouse.find(self.table)):
            raise LoadRefused(f"its parent {self.table} has not been loaded")
        surrogate_key = self.surrogate_key
        snapshot = parent.latest()
        effective_at = context.effective_at
        partitions = [CURRENT] if effective_at >= loaded_until(snapshot) else []
        versions_df = read_as_of(
            with_validity_columns(parent.read(*partitions, snapshot=snapshot)),
            effective_at,
        )
        parent_df = versions_df.filter(F.col(surrogate_key) != UNKNOWN_KEY).select(
            *parent.keys, surrogate_key, *self.copied
        )
        key_filter = BatchKeyFilter(rows, parent.keys, snapshot.row_count(CURRENT))
        lookup_df = key_filter.narrow(parent_df).withColumnsRenamed(dict(self.copied))
        joined_df = spread_join(rows, lookup_df, parent.keys)
        if self.required:
            return store(
                with_reject_reason(
                    joined_df,
                    null_key=any_null(parent.keys),
                    orphan=F.isnull(surrogate_key),
                )
            )
        return store(joined_df.fillna({surrogate_key: UNKNOWN_KEY}))
