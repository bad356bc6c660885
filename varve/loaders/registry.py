"""Persistent registry for a master key sequence, and batch lookups against it."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from varve.context import LoadContext
from varve.loaders.base import StagedLoad, Loader, LoadRefused
from varve.operators.columns import with_audit_columns
from varve.operators.master_keys import (
    KeyDomain,
    build_registry_entries,
    with_master_key,
)
from varve.operators.narrowing import BatchKeyFilter
from varve.operators.rows import accepted
from varve.sources.scratch import store
from varve.sources.table import Snapshot
from varve.sources.warehouse import Warehouse
from varve.spec import TableSpec

REGISTRY_SCHEMA = (
    "bk_hash string, domain_key bigint, mk_column_name string, mk_value bigint"
)
INHERITED = "inherited"


class RegistryLoader(Loader):
    """Assigns each new business key in a batch a master key greater than all existing ones.

    The registry is append-only, so a published master key never changes. Rows with a null key
    or an unregistered source system are quarantined.

    Args:
        systems: The registered source systems, with ``system_code`` and ``system_key``.
    """

    default_severities = {}

    def __init__(self, warehouse: Warehouse, domain: KeyDomain, systems: DataFrame):
        name = f"keys.{domain.domain_key}.{domain.mk_column_name}"
        super().__init__(warehouse, TableSpec(name, REGISTRY_SCHEMA, ["bk_hash"]))
        self.domain = domain
        self.systems = systems

    def inherit(self, seed_df: DataFrame, context: LoadContext) -> None:
        """Seed the registry with this sequence's distinct ``seed_df`` entries, unless it exists."""
        if not self.table.latest().number:
            df = with_audit_columns(
                self.domain.labelled(self.domain.entries(seed_df)), context
            )
            self.table.publish(
                self.table.write(df, Snapshot(), [INHERITED], key="mk_value")
            )

    def entries(self, *parts: str) -> DataFrame:
        """Return each ``bk_hash``'s master key: ``INHERITED``, allocated (``CURRENT``), or both."""
        return self.table.read(*parts).select("bk_hash", "mk_value")

    def attach(self, rows: DataFrame, key_col: str) -> DataFrame:
        """Add each row's master key as ``key_col``, rejecting rows that cannot be assigned one."""
        return with_master_key(self._screen(rows), self.entries(), key_col).drop(
            "system_key"
        )

    @contextmanager
    def keyed(
        self, rows: DataFrame, key_col: str, context: LoadContext
    ) -> Iterator[DataFrame]:
        """Allocate and attach master keys in one step, hashing the business keys only once.

        Allocation is idempotent, so it is not logged as a load and is never skipped.
        """
        with store(self._screen(rows).drop("system_key")) as hashed_df:
            base = self.table.latest()
            staged_load = self._write(accepted(hashed_df), context, base)
            if staged_load.figures["rows_new"]:
                self.table.publish(replace(staged_load.snapshot, load=base.load))
            self.table.discard_unused()
            entries_df = self._entries_near(hashed_df, staged_load.snapshot)
            materialized = store(
                with_master_key(hashed_df, entries_df, key_col).drop("bk_hash")
            )
        with materialized as result:
            yield result

    def _entries_near(self, hashed_df: DataFrame, snapshot: Snapshot) -> DataFrame:
        """Return the registry entries for a batch's keys. May include entries for other keys."""
        key_filter = BatchKeyFilter(hashed_df, ["bk_hash"], snapshot.row_count())
        return key_filter.narrow(
            self.table.read(snapshot=snapshot).select("bk_hash", "mk_value")
        )

    def _screen(self, source: DataFrame) -> DataFrame:
        return self.domain.screened(source, self.systems)

    def _accepted(self, validated_df: DataFrame) -> DataFrame:
        return accepted(validated_df)

    def _write(
        self, batch: DataFrame, context: LoadContext, base: Snapshot
    ) -> StagedLoad:
        existing_df = self._entries_near(batch, base)
        new_df = self.domain.labelled(
            build_registry_entries(batch, existing_df, base.highest_key)
        )
        df = with_audit_columns(new_df, context)
        draft = self.table.write(df, base, keep=list(base.parts), key="mk_value")
        return StagedLoad(draft, {"rows_new": draft.row_count() - base.row_count()})


@dataclass(frozen=True)
class MasterKeyLookup:
    """Looks up master keys for each batch of a table, allocating new ones as needed.

    Attributes:
        column: The table's master key column.
        domain: The key domain code. A load's ``key_version`` overrides its ``version``.
        name: The name of the master key sequence within the domain.
        keys: The columns that identify an entity within its ``system_code``.
        systems: The warehouse table of registered source systems.
        domains: The warehouse table of registered key domains.
    """

    warehouse: Warehouse
    column: str
    domain: str
    name: str
    keys: Sequence[str]
    version: str = "1"
    systems: str = "source_systems"
    domains: str = "key_domains"

    def registry(self, context: LoadContext) -> RegistryLoader:
        """Return the registry for a load. Raises ``LoadRefused`` if the domain is unregistered."""
        version = context.key_version or self.version
        domains_df = self._read(self.domains)
        try:
            domain = KeyDomain.find(
                domains_df, self.domain, version, self.name, self.keys
            )
        except LookupError as error:
            raise LoadRefused(str(error)) from error
        domain = replace(domain, separator=context.separator or domain.separator)
        return RegistryLoader(self.warehouse, domain, self._read(self.systems))

    def __call__(self, rows: DataFrame, context: LoadContext):
        return self.registry(context).keyed(rows, self.column, context)

    def _read(self, name: str) -> DataFrame:
        if not (table := self.warehouse.find(name)):
            raise LoadRefused(f"the warehouse has no table {name}")
        return table.read()
