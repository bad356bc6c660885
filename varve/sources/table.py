"""Write-audit-publish Parquet tables that never expose partial writes to readers.

Rows are written to a new folder. Publishing adds a small, versioned manifest listing the table's
folders and files, and readers scan the paths in the latest manifest. No data is renamed or
rewritten in place, so the protocol also works on object stores. A table has one writer at a time.

A table is divided into named partitions (*parts*), such as its current and closed row versions,
which are published atomically. A write overwrites a partition, appends to it, or replaces some of
its files.
"""

import json
import time
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from itertools import islice
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from varve.functions.names import quoted
from varve.operators.statistics import (
    SKETCH_SCHEMA,
    build_column_sketches,
    merge_column_sketches,
)
from varve.session import create_control_table
from varve.sources.clustered import target_file_count, write_ordered
from varve.sources.folders import Folder, OwnFolder
from varve.sources.scratch import observe_metrics

PART_COLUMN = "dw_part"
CURRENT = "current"
QUARANTINE = "quarantine"
# These partitions hold the last load's changes. They are read only when explicitly requested.
ADDED, REPLACED = LAST_CHANGES = ("added", "replaced")

RETAINED_GENERATIONS = 2
RETENTION_SETTING = "spark.varve.retentionHours"
DEFAULT_RETENTION_HOURS = 24

# A compact ID for a row's source file. Files whose hashes collide are simply rewritten together.
FILE_PATH_HASH = "hash(_metadata.file_path)"
_FILE_PATH = "substring_index(_metadata.file_path, '/', -4)"

# Publish callbacks: Spark session -> name -> (table path, callback).
_followers = WeakKeyDictionary()


@dataclass(frozen=True)
class Snapshot:
    """One version of a table. An unpublished draft has the ``number`` of its base snapshot.

    Attributes:
        parts: The folders and individual files of each partition, relative to the table root.
        counts: The row count of each partition.
        highest_key: The surrogate key high-water mark, including keys of discarded rows.
        load: Writer-supplied metadata about the load that produced this snapshot.
    """

    parts: dict[str, list[str]] = field(default_factory=dict)
    counts: dict[str, int] = field(default_factory=dict)
    highest_key: int = 0
    load: dict = field(default_factory=dict)
    number: int = 0

    def paths(self, *partitions: str) -> list[str]:
        """Return the folders and files of the given partitions, or of the whole table."""
        return [
            path
            for partition in partitions or self.lasting_parts
            for path in self.parts.get(partition, [])
        ]

    def row_count(self, *partitions: str) -> int:
        """Return the row count of the given partitions, or of the whole table."""
        return sum(
            self.counts.get(partition, 0)
            for partition in partitions or self.lasting_parts
        )

    @property
    def lasting_parts(self) -> list[str]:
        """The table's data partitions, excluding those that record the last load's changes."""
        return [partition for partition in self.parts if partition not in LAST_CHANGES]


def get_part_name(path: str) -> str:
    """Return the partition name for a table-relative folder or file path."""
    return _get_data_folder(path).rpartition("=")[2]


class Table:
    """A published table with a fixed schema and the business ``keys`` used by its loader."""

    def __init__(self, folder: Folder, schema: StructType, keys: Sequence[str] = ()):
        self.folder = folder
        self.schema = schema
        self.keys = list(keys)
        self._published = folder / "published"
        self._column_types = {f.name: f.dataType.simpleString() for f in schema}
        self._written: dict[str, OwnFolder] = {}
        self._in_use_until: dict[str, float] = {}
        self._seen_number = 0

    @classmethod
    def open(cls, folder: Folder) -> "Table | None":
        """Open a table using its stored schema and keys, or return None if it does not exist."""
        for _, manifest in cls(folder, StructType())._records():
            schema_ddl = ", ".join(
                f"{quoted(name)} {ddl}" for name, ddl in manifest["columns"].items()
            )
            return cls(folder, StructType.fromDDL(schema_ddl), manifest["keys"])
        return None

    def snapshots(self) -> Iterator[Snapshot]:
        """Yield published snapshots, newest first. At least the latest two retain their files."""
        for snapshot, manifest in self._records():
            if schema_drift := manifest["columns"].items() ^ self._column_types.items():
                names = ", ".join(sorted({name for name, _ in schema_drift}))
                raise ValueError(
                    f"{self.folder.path} is stored with other columns: {names}"
                )
            if manifest["keys"] != self.keys:
                raise ValueError(
                    f"{self.folder.path} is stored with the keys {manifest['keys']}"
                )
            yield snapshot

    def latest(self) -> Snapshot:
        """Return the latest snapshot, or an empty version 0 if the table does not exist."""
        return next(self.snapshots(), Snapshot())

    def previous(self) -> Snapshot:
        """Return the snapshot preceding the latest one."""
        return next(islice(self.snapshots(), 1, None), Snapshot())

    def read(self, *partitions: str, snapshot: Snapshot | None = None) -> DataFrame:
        """Read the given partitions, or the whole table, as of ``snapshot`` (default: latest)."""
        return self.scan((snapshot or self.latest()).paths(*partitions))

    def scan(self, paths: Iterable[str]) -> DataFrame:
        """Read the given folders and files, relative to the table root."""
        full_paths = [(self.folder / path).path for path in sorted(paths)]
        return self.folder.spark.read.schema(self.schema).parquet(*full_paths)

    def tagged_files(
        self, paths: Sequence[str], file_hashes: Collection[int]
    ) -> dict[str, int]:
        """Count rows per file under ``paths`` whose ``FILE_PATH_HASH`` is in ``file_hashes``."""
        if not file_hashes:
            return {}
        matched_df = self.scan(paths).filter(
            f"{FILE_PATH_HASH} IN ({', '.join(map(str, file_hashes))})"
        )
        return dict(matched_df.groupBy(F.expr(_FILE_PATH)).count().collect())

    def write(
        self,
        rows: DataFrame,
        base: Snapshot,
        partitions: Sequence[str] = (CURRENT,),
        *,
        keep: Sequence[str] = (),
        replaced: Mapping[str, int] | None = None,
        key: str | None = None,
        cluster_by: Sequence[str] = (),
    ) -> Snapshot:
        """Write a draft snapshot on top of ``base``. It is invisible to readers until published.

        Args:
            rows: The new rows. Must have a ``dw_part`` column when writing multiple ``partitions``.
            keep: The partitions of ``base`` to retain and append to. All others are overwritten.
            replaced: Files to drop from the retained partitions, as returned by ``tagged_files``.
            key: The surrogate key column, used to update the high-water mark.
            cluster_by: Columns to sort the files by.
        """
        partition_expr = (
            PART_COLUMN
            if PART_COLUMN in rows.columns
            else f"'{partitions[0]}' AS {PART_COLUMN}"
        )
        rows = rows.selectExpr(partition_expr, *map(quoted, self.schema.names))
        metric_exprs = {
            name: f"count_if({PART_COLUMN} = '{name}')" for name in partitions
        }
        metric_exprs["highest_key"] = f"max({quoted(key) if key else 0})"
        rows, observation = observe_metrics(rows, **metric_exprs)
        target = self._write_parts(rows, partitions, cluster_by)
        metrics = observation.get
        if cluster_by and any(
            len((target / name).names()) > 1 for name in target.names()
        ):
            # Range partitioning samples its input, so reread the files to avoid rerunning the merge.
            unclustered_df = self.folder.spark.read.schema(rows.schema).parquet(
                target.path
            )
            target, num_files = self._new_folder(partitions), target_file_count(
                sum(metrics[name] for name in partitions)
            )
            write_ordered(
                unclustered_df,
                target.path,
                cluster_by,
                num_files,
                folders=[PART_COLUMN],
            )

        paths, counts, replaced = {}, {}, replaced or {}
        for name in keep:
            removed_files = {
                path: count
                for path, count in replaced.items()
                if get_part_name(path) == name
            }
            paths[name] = self._without(base.paths(name), removed_files)
            counts[name] = base.row_count(name) - sum(removed_files.values())
        for name in filter(metrics.get, partitions):
            paths[name] = [*paths.get(name, []), _part_path(target, name)]
            counts[name] = counts.get(name, 0) + metrics[name]
        highest_key = max(base.highest_key, metrics["highest_key"] or 0)
        return Snapshot(paths, counts, highest_key, number=base.number)

    def publish(self, draft: Snapshot) -> Snapshot:
        """Commit a draft as the latest snapshot. Fails if another writer committed first."""
        snapshot = replace(draft, number=draft.number + 1)
        manifest = {
            "columns": self._column_types,
            "keys": self.keys,
            "published_at": time.time(),
            "snapshot": asdict(snapshot),
        }
        self._published.create_text(_record_name(snapshot.number), json.dumps(manifest))
        referenced_folders = map(_get_data_folder, snapshot.paths(*snapshot.parts))
        self._in_use_until |= dict.fromkeys(
            self._written.keys() & referenced_folders, float("inf")
        )
        for path, callback in list(_followers.get(self.folder.spark, {}).values()):
            if path == self.folder.path:
                callback(self)
        return snapshot

    def follow(self, name: str, callback: Callable[["Table"], object]) -> None:
        """Call ``callback`` whenever this session publishes the table, until ``name`` is reused."""
        _followers.setdefault(self.folder.spark, {})[name] = self.folder.path, callback

    def ensure(self) -> None:
        """Create an empty table if it does not exist."""
        if not self._last_number():
            self.publish(Snapshot())

    def recreate(self) -> None:
        """Truncate the table and replace its stored schema with this instance's schema."""
        self.publish(Snapshot(number=self._last_number()))

    def overwrite(
        self, rows: DataFrame, partitions: Sequence[str] = (CURRENT,)
    ) -> None:
        """Overwrite the table with ``rows``, which may be derived from the table itself."""
        self.publish(self.write(rows, self.latest(), partitions))
        self.discard_unused()

    def append(self, rows: DataFrame) -> None:
        """Append rows without rewriting existing files."""
        base = self.latest()
        self.publish(self.write(rows, base, keep=list(base.parts)))

    def compact(self, partition: str) -> None:
        """Compact a partition's small files into evenly sized ones without changing any rows."""
        base = self.latest()
        compacted_df = self.scan(base.paths(partition)).repartition(
            target_file_count(base.row_count(partition))
        )
        draft = self.write(
            compacted_df,
            base,
            [partition],
            keep=[name for name in base.parts if name != partition],
        )
        self.publish(replace(base, parts=draft.parts, counts=draft.counts))

    def discard_unused(self) -> None:
        """Delete folders written by this instance that readers no longer need.

        These are unpublished drafts and data that has been superseded for longer than the
        retention period.
        """
        if not self._written:
            return
        now = time.time()
        retention = self._retention_seconds()
        for path in self._written.keys() - map(
            _get_data_folder, self._paths_in_use(since=float("inf"))
        ):
            self._in_use_until[path] = min(now, self._in_use_until.get(path, 0))
            if self._in_use_until[path] + retention <= now:
                del self._in_use_until[path]
                self._written.pop(path).remove()

    def unused_folders(self) -> list[str]:
        """Return the paths that a retention job can safely delete while no load is running.

        These are expired folders from earlier runs and expired files in folders still in use.
        """
        data_folder = self.folder / "data"
        stored_paths = {
            f"data/{name}/{partition}"
            for name in data_folder.names()
            for partition in (data_folder / name).names()
        }
        live_paths = self._paths_in_use(since=time.time() - self._retention_seconds())
        return [
            (self.folder / path).path
            for path in self._without(stored_paths - live_paths, live_paths)
        ]

    def refresh_statistics(self) -> None:
        """Store per-file column sketches for the latest snapshot.

        The refresh is incremental: only files written since the last refresh are scanned.
        """
        spark, latest = self.folder.spark, self.latest()
        analyzed_snapshots = (
            snapshot
            for snapshot, _ in self._records()
            if self._statistics_folder(snapshot).names()
        )
        last_analyzed = next(analyzed_snapshots, None)
        if last_analyzed == latest:
            return
        analyzed_folders = (
            set(map(_get_data_folder, last_analyzed.paths()))
            if last_analyzed
            else set()
        )
        analyzed_paths = {
            path
            for path in latest.paths()
            if _get_data_folder(path) in analyzed_folders
        }
        sketches_df = build_column_sketches(
            self.scan(set(latest.paths()) - analyzed_paths), F.expr(_FILE_PATH)
        )
        if analyzed_paths:
            candidate_paths = F.explode(
                F.array("piece", F.substring_index("piece", "/", 3))
            )
            previous_df = self._sketches(last_analyzed).withColumn(
                "path", candidate_paths
            )
            reused_df = previous_df.join(
                create_control_table(spark, zip(analyzed_paths), "path string"),
                "path",
                "left_semi",
            )
            sketches_df = sketches_df.unionByName(reused_df.drop("path"))
        sketches_df.write.mode("append").parquet(self._statistics_folder(latest).path)

    def statistics(self) -> DataFrame:
        """Return the latest snapshot's column statistics. Call ``refresh_statistics`` first."""
        return merge_column_sketches(self._sketches(self.latest()), self.schema.names)

    def _retention_seconds(self) -> float:
        hours = self.folder.spark.conf.get(
            RETENTION_SETTING, str(DEFAULT_RETENTION_HOURS)
        )
        return 3_600 * float(hours)

    def _sketches(self, snapshot: Snapshot) -> DataFrame:
        reader = self.folder.spark.read.schema(SKETCH_SCHEMA)
        return reader.parquet(self._statistics_folder(snapshot).path)

    def _without(
        self, paths: Collection[str], excluded_files: Collection[str]
    ) -> list[str]:
        """Return ``paths`` minus ``excluded_files``, expanding affected folders into files."""
        affected_folders = set(map(_get_data_folder, excluded_files)).intersection(
            paths
        )
        expanded_files = [
            f"{path}/{name}"
            for path in affected_folders
            for name in (self.folder / path).names()
        ]
        return sorted(
            {*paths, *expanded_files}.difference(affected_folders, excluded_files)
        )

    def _write_parts(
        self, rows: DataFrame, partitions: Sequence[str], order: Sequence[str]
    ) -> Folder:
        target = self._new_folder(partitions)
        sorted_df = rows.sortWithinPartitions(PART_COLUMN, *order) if order else rows
        if len(partitions) > 1:
            sorted_df.write.partitionBy(PART_COLUMN).parquet(target.path)
        else:
            sorted_df.drop(PART_COLUMN).write.parquet(
                (self.folder / _part_path(target, *partitions)).path
            )
        return target

    def _new_folder(self, partitions: Sequence[str]) -> OwnFolder:
        folder = (self.folder / "data").fresh()
        self._written |= {
            _part_path(folder, name): folder / f"{PART_COLUMN}={name}"
            for name in partitions
        }
        return folder

    def _statistics_folder(self, snapshot: Snapshot) -> Folder:
        return self.folder / f"statistics/{snapshot.number:010d}"

    def _last_number(self) -> int:
        """Find the latest published version by exponential search, avoiding a full listing."""
        version, step = self._seen_number, 1
        while step:
            if self._published.exists(_record_name(version + step)):
                version, step = version + step, 2 * step
            else:
                step //= 2
        self._seen_number = version
        return version

    def _records(self) -> Iterator[tuple[Snapshot, dict]]:
        for version in range(self._last_number(), 0, -1):
            manifest = json.loads(self._published.read_text(_record_name(version)))
            yield Snapshot(**manifest["snapshot"]), manifest

    def _paths_in_use(self, since: float) -> set[str]:
        """Return the paths of the retained generations and any snapshot visible after ``since``."""
        paths = set()
        for generation, (snapshot, manifest) in enumerate(self._records(), 1):
            paths.update(snapshot.paths(*snapshot.parts))
            if generation >= RETAINED_GENERATIONS and manifest["published_at"] <= since:
                break
        return paths


def _get_data_folder(path: str) -> str:
    return "/".join(path.split("/")[:3])


def _record_name(version: int) -> str:
    return f"{version:010d}.json"


def _part_path(folder: Folder, partition: str) -> str:
    return f"data/{folder.name}/{PART_COLUMN}={partition}"
