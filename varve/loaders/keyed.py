"""Shared merge logic for most loaders. The algorithm is the same for any table or batch size.

1. Compare the batch with the stored keys and a digest of their tracked columns to find the changed
   keys and the files that contain them.
2. Read only those files in full, merge in the changes, and rewrite them in key order.
3. Compute check metrics on the written draft snapshot, so checks see the same data as readers.

A key has at most one row in each mutable part, so steps 1 and 2 each need only one aggregation by
key. Partial aggregation also reduces hot keys in the batch before the shuffle.
"""

from abc import abstractmethod
from collections.abc import Iterable, Mapping
from datetime import datetime
from functools import cached_property
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from varve.context import LoadContext, LoadType
from varve.functions.hashing import comparison_digest_sql
from varve.functions.names import quoted, string_literal_sql
from varve.functions.times import instant_sql
from varve.layout import UNKNOWN_KEY
from varve.loaders.base import StagedLoad, Loader
from varve.operators.changes import classify_change
from varve.operators.checks import compute_batch_metrics
from varve.operators.narrowing import BatchKeyFilter
from varve.operators.rows import union_by_name
from varve.operators.surrogate_keys import deterministic_key
from varve.operators.unknown_member import build_unknown_row
from varve.session import run_concurrently
from varve.sources.clustered import select_files_to_rewrite
from varve.sources.scratch import MaterializedRows, observe_metrics, store
from varve.sources.table import (
    CURRENT,
    FILE_PATH_HASH,
    PART_COLUMN,
    Snapshot,
    get_part_name,
)

_CHANGE_COUNTS = {
    "rows_new": "count_if(_change = 'New')",
    "rows_updated": "count_if(_change = 'Update')",
    "rows_deleted": "count_if(_change = 'Delete')",
}


def changed(*change_types: str) -> Column:
    """Return whether the key's change type is one of ``change_types``. Never null."""
    return F.expr(
        " OR ".join(f"_change <=> '{change_type}'" for change_type in change_types)
    )


def stored(part: str) -> Column:
    """Return the key's existing row in ``part`` as a struct of non-key columns, or null."""
    return F.col(f"_{part}")


def get_load_parameter(name: str) -> Column:
    """Return a parameter of the current load; see ``KeyedLoader._parameters``."""
    return F.col(f"_load.{name}")


def generate_surrogate_key() -> Column:
    """A surrogate key above all that the table has held. It does not depend on partitioning."""
    return get_load_parameter("highest_key") + F.col("_key_step")


def build_audit_columns() -> dict[str, Column]:
    """Build the audit columns for the current load."""
    return {
        "dw_session_no": get_load_parameter("session_no"),
        "dw_package_name": get_load_parameter("package_name"),
        "dw_update_date": get_load_parameter("now"),
    }


def replace_fields(row: Column, **values: Column) -> Column:
    """Return the row struct with the given fields replaced."""
    for name, value in values.items():
        row = row.withField(name, value)
    return row


class KeyedLoader(Loader):
    """Base loader that merges by key. Subclasses define each key's output row in each part.

    Attributes:
        rewritten: Mutable parts, updated by rewriting the affected files (copy-on-write).
        appended: Append-only parts. Their existing rows are never rewritten.
        transient: Parts that describe only the latest load. They are overwritten without
            being read.
        in_key_order: Whether to range-partition output by key, so that later changes to
            adjacent keys affect few files.
    """

    rewritten: ClassVar[tuple[str, ...]] = (CURRENT,)
    appended: ClassVar[tuple[str, ...]] = ()
    transient: ClassVar[tuple[str, ...]] = ()
    in_key_order: ClassVar[bool] = True

    def current(self) -> DataFrame:
        """Return the current rows without scanning historical files."""
        return self.table.read(CURRENT)

    def row_counts(self) -> dict[str, int]:
        """Return the published row count of each part."""
        snapshot = self.table.latest()
        return {
            part: snapshot.row_count(part) for part in (*self.rewritten, *self.appended)
        }

    @abstractmethod
    def _next_rows(self) -> dict[str, Column]:
        """Return the key's post-load row per part (the added row if append-only), or null."""

    def _new_row(self, **metadata: Column) -> Column:
        """A row of the staged values, hashed and stamped, under a new surrogate key."""
        spec = self.spec
        values = {name: F.col(f"_staged.{quoted(name)}") for name in spec.values}
        values |= {
            "dw_hash": F.col("_hash"),
            spec.surrogate_key: generate_surrogate_key(),
        }
        values |= build_audit_columns() | metadata
        return F.struct(*[values[name].alias(name) for name in self._row_type.names])

    def _compared(self, prefix: str) -> str:
        """Return the change detection SQL expression, with ``prefix`` qualifying its columns."""
        return comparison_digest_sql(
            [prefix + quoted(name) for name in self.spec.tracked]
        )

    def _is_unchanged(self, staged: Column, current: Column) -> Column:
        """Return whether the staged and current rows match, given their ``_compared`` values."""
        return staged == current

    def _effective_at(self, context: LoadContext) -> datetime:
        """Return the effective timestamp that the table records for a load."""
        return context.effective_at

    def _unknown_bookkeeping(self) -> Mapping[str, Column]:
        """Return the unknown member's values for loader-specific metadata columns."""
        return {}

    def _more_figures(self, draft: Snapshot, context: LoadContext) -> dict[str, int]:
        """Compute metrics for loader-specific checks over the full draft snapshot."""
        return {}

    def _from_files(self, df: DataFrame) -> DataFrame:
        """Convert stored rows to ``schema``, for loaders with a different storage schema."""
        return df

    def _to_files(self, df: DataFrame) -> DataFrame:
        """Convert rows to the storage schema. The inverse of ``_from_files``."""
        return df

    def _write(
        self, batch: DataFrame, context: LoadContext, base: Snapshot
    ) -> StagedLoad:
        changes = self._changes(batch, context, base)
        if base.paths(*self.rewritten):
            file_hash_aggs = {
                part: f"collect_set(_{part}_file)" for part in self.rewritten
            }
            with (materialized := store(changes, **file_hash_aggs)) as changes:
                files = self._touched_files(materialized, base)
                draft, counts = self._merge(changes, files, context, base)
        else:
            draft, counts = self._merge(changes, {}, context, base)
        return self._checked(draft, counts, batch, context, base)

    def _changes(
        self, batch: DataFrame, context: LoadContext, base: Snapshot
    ) -> DataFrame:
        """Return the keys to write with their ``_change``, ``_staged`` row and file per part."""
        spec = self.spec
        is_full = context.load_type is LoadType.FULL
        inputs = [
            batch.selectExpr(
                *self._keys,
                # Use a placeholder field because an empty struct cannot be written.
                f"{_struct_sql(spec.values) if spec.values else 'struct(0 AS _none)'} AS _staged",
                f"{_struct_sql(spec.newest_by or spec.values)} AS _order",
            )
        ]
        key_filter = BatchKeyFilter(
            batch, spec.keys, 0 if is_full else base.row_count(*self.rewritten)
        )
        for part in self.rewritten:
            columns = [*self._keys, f"{FILE_PATH_HASH} AS _{part}_file"]
            columns += [f"{self._compared('')} AS _compared"] if part == CURRENT else []
            existing_df = self._without_unknown(self.table.read(part, snapshot=base))
            inputs.append(key_filter.narrow(existing_df.selectExpr(*columns)))

        file_aggs = [f"max(_{part}_file) AS _{part}_file" for part in self.rewritten]
        aggs = [
            "max_by(_staged, _order) AS _staged",
            "max(_compared) AS _compared",
            *file_aggs,
        ]
        combined_df = union_by_name(inputs).groupBy(*self._keys).agg(*map(F.expr, aggs))
        is_unchanged = self._is_unchanged(
            F.expr(self._compared("_staged.")), F.col("_compared")
        )
        change = classify_change("_staged", "_compared", is_unchanged, F.lit(is_full))
        write_filter = (
            "_change IS NOT NULL" if context.reload_unchanged else "_change != 'Skip'"
        )
        changes = (
            combined_df.withColumn("_change", change)
            .filter(write_filter)
            .drop("_compared")
        )
        if not spec.surrogate_key:
            return changes
        return changes.withColumn("_key_step", deterministic_key(self._keys, 0))

    def _touched_files(
        self, changes: MaterializedRows, base: Snapshot
    ) -> dict[str, int]:
        """Return the files containing changed keys, plus those in between for clustered tables."""
        hashes = {
            file_hash for part in self.rewritten for file_hash in changes.figures[part]
        }
        if cluster_by := self.spec.cluster_by:
            upserts_df = changes.rows.filter("_staged IS NOT NULL").select(
                *self._keys, "_staged.*"
            )
            if key := self.spec.surrogate_key:
                upserts_df = upserts_df.withColumn(
                    key, F.lit(base.highest_key + 1).cast("bigint")
                )
            current_df = self.table.read(CURRENT, snapshot=base)
            hashes.update(
                select_files_to_rewrite(
                    current_df, F.expr(FILE_PATH_HASH), hashes, upserts_df, cluster_by
                )
            )
        return self.table.tagged_files(base.paths(*self.rewritten), hashes)

    def _merge(
        self,
        changes: DataFrame,
        files: Mapping[str, int],
        context: LoadContext,
        base: Snapshot,
    ) -> tuple[Snapshot, dict[str, int]]:
        """Merge the changes with the rows in ``files``. Return the draft and change counts."""
        null_row = f"CAST(NULL AS struct<{_fields_sql(self._row_type)}>)"
        change_cols = [
            name
            for name in ("_staged", "_change", "_key_step")
            if name in changes.columns
        ]
        null_part_cols = [f"{null_row} AS _{part}" for part in self.rewritten]
        staged_df = changes.selectExpr(*self._keys, *change_cols, *null_part_cols)
        combined_df = union_by_name(
            [staged_df, *self._stored_sides(files, context, base)]
        )
        if self.in_key_order:
            combined_df = combined_df.repartitionByRange(
                *self._keys
            ).sortWithinPartitions(*self._keys)
        if files:
            names = [*change_cols, *(f"_{part}" for part in self.rewritten)]
            aggs = [F.expr(f"any_value({name}, true) AS {name}") for name in names]
            combined_df = combined_df.groupBy(*self._keys).agg(*aggs)

        values = {name: F.col(f"_staged.{quoted(name)}") for name in self.spec.values}
        values |= {key: F.col(quoted(key)) for key in self.spec.keys}
        row_hash = F.when(
            F.isnotnull("_staged"), self._row_hash(values, context)
        ).alias("_hash")
        merged_df = combined_df.select("*", row_hash, self._parameters(context, base))
        merged_df, observation = observe_metrics(
            merged_df.select(*self._outcome), **_CHANGE_COUNTS
        )
        parts = (*self.rewritten, *self.appended, *self.transient)
        draft = self.table.write(
            self._to_files(self._flattened(merged_df, parts)),
            base,
            parts,
            keep=(*self.rewritten, *self.appended),
            replaced=files,
            key=self.spec.surrogate_key,
            cluster_by=self.spec.cluster_by,
        )
        return draft, observation.get

    def _checked(
        self,
        draft: Snapshot,
        counts: Mapping[str, int],
        batch: DataFrame,
        context: LoadContext,
        base: Snapshot,
    ) -> StagedLoad:
        """Compute all check metrics and control totals from the written rows."""
        spec = self.spec
        current_df = self.table.read(CURRENT, snapshot=draft)
        metrics, extra_metrics, totals = run_concurrently(
            self.spark,
            lambda: compute_batch_metrics(
                batch, current_df, spec.keys, spec.surrogate_key
            ),
            lambda: self._more_figures(draft, context),
            lambda: self._control_totals(current_df),
        )
        keys_read, totals["live_rows"] = metrics.pop("keys_read"), metrics.pop(
            "live_rows"
        )
        metrics["rows_accepted"] = metrics["rows_read"]
        metrics["rows_skipped"] = (
            keys_read - counts["rows_new"] - counts["rows_updated"]
        )
        # Duplicate keys count towards rows_read only for raw batches (no newest_by).
        if spec.newest_by:
            metrics["rows_read"] = keys_read
        # The row count check must also fail if a file rewrite drops an unchanged row.
        expected_rows = (
            base.row_count(CURRENT) + counts["rows_new"] - counts["rows_deleted"]
        )
        if (
            missing_rows := expected_rows
            - totals["live_rows"]
            - metrics["unknown_rows"]
        ) > 0:
            metrics["rows_written"] = min(
                metrics["rows_written"], metrics["rows_read"] - missing_rows
            )
        serialized_totals = {name: str(total or 0) for name, total in totals.items()}
        return StagedLoad(draft, metrics | counts | extra_metrics, serialized_totals)

    def _control_totals(self, current_df: DataFrame) -> dict:
        if not self.spec.control_totals:
            return {}
        sums = [
            F.sum(quoted(name)).alias(f"live_{name}")
            for name in self.spec.control_totals
        ]
        return self._without_unknown(current_df).agg(*sums).first().asDict()

    def _without_unknown(self, df: DataFrame) -> DataFrame:
        if not self.spec.unknown_member:
            return df
        return df.filter(f"{quoted(self.spec.surrogate_key)} != {UNKNOWN_KEY}")

    def _stored_sides(
        self, files: Iterable[str], context: LoadContext, base: Snapshot
    ) -> Iterable[DataFrame]:
        """Yield the merge's target DataFrames, with each row as a struct named after its part."""

        def pack_rows(df: DataFrame, part: str) -> DataFrame:
            return df.selectExpr(
                *self._keys, f"{_struct_sql(self._row_type.names)} AS _{part}"
            )

        if self.spec.unknown_member and not base.paths(CURRENT):
            metadata = self._unknown_bookkeeping()
            yield pack_rows(
                build_unknown_row(
                    self.spark, self.spec, self.schema, context, metadata
                ),
                CURRENT,
            )
        for part in self.rewritten:
            if paths := [path for path in files if get_part_name(path) == part]:
                yield pack_rows(self._from_files(self.table.scan(paths)), part)

    def _flattened(self, merged_df: DataFrame, parts: Iterable[str]) -> DataFrame:
        structs = ", ".join(
            f"struct('{part}' AS {PART_COLUMN}, _{part} AS _row)" for part in parts
        )
        df = merged_df.selectExpr(*self._keys, f"inline(array({structs}))").filter(
            "_row IS NOT NULL"
        )
        return df.selectExpr(PART_COLUMN, *self._keys, "_row.*")

    def _parameters(self, context: LoadContext, base: Snapshot) -> Column:
        """Pack the load parameters into a struct so row expressions can be reused across loads.

        The condition is always false. It prevents the optimizer from constant-folding the values
        into the generated code, which would force recompilation and JIT warm-up for every batch.
        """
        parameters = {
            "session_no": string_literal_sql(context.session_no),
            "package_name": string_literal_sql(context.package_name),
            "now": instant_sql(context.now),
            "effective_at": instant_sql(self._effective_at(context)),
            "start_of_time": instant_sql(context.start_of_time),
            "open_end": instant_sql(context.open_end),
            "is_initial": context.load_type is LoadType.INITIAL,
            "reload_unchanged": context.reload_unchanged,
            "highest_key": f"{base.highest_key}L",
        }
        fields = ", ".join(f"{value} AS {name}" for name, value in parameters.items())
        return F.expr(f"if(_change <=> '', NULL, struct({fields})) AS _load")

    @cached_property
    def _keys(self) -> list[str]:
        return list(map(quoted, self.spec.keys))

    @cached_property
    def _row_type(self) -> StructType:
        return StructType(
            [field for field in self.schema if field.name not in self.spec.keys]
        )

    @cached_property
    def _outcome(self) -> list[Column]:
        part_cols = [row.alias(f"_{part}") for part, row in self._next_rows().items()]
        return [*map(F.col, [*self._keys, "_change"]), *part_cols]


def _struct_sql(names: Iterable[str]) -> str:
    return f"struct({', '.join(map(quoted, names))})"


def _fields_sql(schema: StructType) -> str:
    return ", ".join(
        f"{quoted(field.name)}: {field.dataType.simpleString()}" for field in schema
    )
