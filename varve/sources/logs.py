"""Append-only load and check logs. Each entry is a small JSON file that Spark can read."""

import json
from collections.abc import Sequence
from dataclasses import asdict, is_dataclass
from datetime import datetime
from enum import StrEnum
from hashlib import sha256
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varve.context import LoadContext, utc_now
from varve.functions.times import instant_sql
from varve.operators.checks import CHECK_RESULT_SCHEMA, CheckResult
from varve.sources.folders import Folder

ENTRY_SCHEMA = f"""
    object_code string, session_no string, package_name string, entry_no int,
    logged_at timestamp_ntz, effective_at timestamp_ntz, status string, message string,
    sources array<string>, settings string, checks array<struct<{CHECK_RESULT_SCHEMA}>>,
    counts map<string, bigint>, totals map<string, string>, rejects string
"""


class Status(StrEnum):
    """The status of a load. A skipped load is logged but keeps its previous status."""

    READY = "Ready"
    RUNNING = "Running"
    SUCCEEDED = "Succeeded"
    FAILED = "Failed"
    SKIPPED = "Skipped"


RUNNABLE_STATUSES = (Status.READY, Status.FAILED)


class LoadLog:
    """The audit log of a warehouse, with one folder per table, session and package.

    A status lookup lists only that folder, so its cost is independent of the total log size.
    """

    def __init__(self, folder: Folder):
        self.folder = folder

    def append(
        self, table: str, context: LoadContext, status: Status, **details
    ) -> int:
        """Append an entry and return its number. ``details`` are columns of ``ENTRY_SCHEMA``.

        Appending ``Status.READY`` resets a load that a crashed process left marked as running.
        """
        folder = self._load_folder(table, context)
        entry_no = len(folder.names()) + 1
        entry = {
            "object_code": table,
            "session_no": context.session_no,
            "package_name": context.package_name,
            "entry_no": entry_no,
            "logged_at": utc_now(),
            "effective_at": context.effective_at,
            "status": status,
            **details,
        }
        folder.create_text(
            f"{entry_no:06d}.{status}.json", json.dumps(entry, default=_to_serializable)
        )
        return entry_no

    def status(self, table: str, context: LoadContext) -> Status:
        """Return the latest status of a load, or ``Status.READY`` if it was never logged."""
        return self._latest(table, context)[1]

    def open_attempt(self, table: str, context: LoadContext) -> int | None:
        """Return the entry number of the in-progress attempt, or None if there is none."""
        entry_no, status = self._latest(table, context)
        return entry_no if status is Status.RUNNING else None

    def succeeded_since(self, table: str, start_time: datetime) -> list[LoadContext]:
        """Return the successful loads with an effective time at or after ``start_time``."""
        predicate = f"status = '{Status.SUCCEEDED}' AND effective_at >= {instant_sql(start_time)}"
        grouped_entries = (
            self.entries(table).filter(predicate).groupBy("session_no", "package_name")
        )
        loads = grouped_entries.agg(
            F.max("effective_at").alias("effective_at")
        ).collect()
        return [LoadContext(**load.asDict()) for load in loads]

    def entries(self, table: str | None = None) -> DataFrame:
        """Return the log entries for ``table``, or for all tables if omitted."""
        return _read_entries(
            self.folder / table if table else self.folder, ENTRY_SCHEMA
        )

    def outcomes(self, table: str | None = None) -> DataFrame:
        """Return the final entry of each completed attempt, with its checks, counts or error."""
        return self.entries(table).filter(
            f"status IN ('{Status.SUCCEEDED}', '{Status.FAILED}')"
        )

    def _latest(self, table: str, context: LoadContext) -> tuple[int, Status]:
        for name in reversed(self._load_folder(table, context).names()):
            entry_no, status, _ = name.split(".")
            if status != Status.SKIPPED:
                return int(entry_no), Status(status)
        return 0, Status.READY

    def _load_folder(self, table: str, context: LoadContext) -> Folder:
        load_hash = sha256(json.dumps(context.identity).encode()).hexdigest()[:32]
        return self.folder / table / load_hash


class CheckLog:
    """A log of standalone data quality checks, run outside any load."""

    def __init__(self, folder: Folder):
        self.folder = folder

    def append(self, table: str, results: Sequence[CheckResult]) -> None:
        """Record the results of one check run on ``table``."""
        audit_fields = {"object_code": table, "logged_at": str(utc_now())}
        lines = [json.dumps({**audit_fields, **asdict(result)}) for result in results]
        self.folder.create_text(f"{uuid4().hex}.json", "\n".join(lines))

    def entries(self) -> DataFrame:
        """Return one row per recorded check result."""
        schema = f"object_code string, logged_at timestamp_ntz, {CHECK_RESULT_SCHEMA}"
        return _read_entries(self.folder, schema)


def _to_serializable(value: object) -> dict | str:
    return asdict(value) if is_dataclass(value) else str(value)


def _read_entries(folder: Folder, schema: str) -> DataFrame:
    reader = folder.spark.read.schema(schema).options(
        recursiveFileLookup=True, mode="FAILFAST"
    )
    return reader.json([folder.path] if folder.exists() else [])
