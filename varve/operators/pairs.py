"""Versioned data stored as a current table and a history table of superseded or deleted rows."""

from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varve.functions.names import quoted
from varve.functions.times import instant, instant_sql
from varve.layout import END_OF_TIME
from varve.operators.history import roll_back_to
from varve.operators.ordered import Lead, OrderedGroups
from varve.operators.rows import union_by_name

HISTORY_ONLY_COLUMNS = ("dw_end_date", "dw_is_deleted", "dw_is_last_version")


class HistoryPair(NamedTuple):
    """A current table, which has no end dates or flags, and its history table."""

    current: DataFrame
    history: DataFrame

    @classmethod
    def split(
        cls, versions: DataFrame, keys: Sequence[str], surrogate_key: str
    ) -> "HistoryPair":
        """Split an SCD Type 2 table on ``dw_is_current`` and flag each key's last closed row."""
        closed = versions.filter("NOT dw_is_current").drop("dw_is_current")
        groups = OrderedGroups(closed, keys, ["dw_version", surrogate_key])
        with_next = groups.scan(closed, _next=Lead("dw_version"))
        return cls(
            versions.filter("dw_is_current").drop(
                "dw_is_current", *HISTORY_ONLY_COLUMNS
            ),
            with_next.withColumn("dw_is_last_version", F.isnull("_next")).drop("_next"),
        )

    def versions(self, open_end_date: datetime = END_OF_TIME) -> DataFrame:
        """Combine both tables into a single SCD Type 2 table."""
        current_metadata = {
            "dw_end_date": instant(open_end_date),
            "dw_is_current": F.lit(True),
            "dw_is_deleted": F.lit(False),
        }
        closed = self.history.drop("dw_is_last_version").withColumn(
            "dw_is_current", F.lit(False)
        )
        return self.current.withColumns(current_metadata).unionByName(closed)

    def stacked(self, name: str = "stored_in") -> DataFrame:
        """Union both tables, tagging each row as ``current`` or ``history`` in column ``name``."""
        return union_by_name(
            df.withColumn(name, F.lit(table)) for table, df in self._asdict().items()
        )

    def rewound(
        self, cutoff: datetime, keys: Sequence[str], surrogate_key: str
    ) -> "HistoryPair":
        """Roll back to just before ``cutoff``. Rows that move between tables keep their keys."""
        return self.split(
            roll_back_to(self.versions(), cutoff, surrogate_key), keys, surrogate_key
        )


class PointInTimeView:
    """A temporary view of the row versions that are valid as of a timestamp.

    The timestamp is the session variable ``<name>_at``, which SQL users change with ``SET VAR``.
    While it is null, the view shows the current rows. The ``surrogate_key`` column is excluded.
    """

    def __init__(self, versions: DataFrame, name: str, surrogate_key: str | None):
        self.spark = versions.sparkSession
        self.name = name
        self._hidden = [surrogate_key] if surrogate_key else []
        self._variable = quoted(f"{name}_at")
        self.spark.sql(f"DECLARE OR REPLACE VARIABLE {self._variable} TIMESTAMP_NTZ")
        self.refresh(versions)
        self.spark.sql(f"""
            CREATE OR REPLACE TEMPORARY VIEW {quoted(name)} AS
            SELECT DISTINCT * FROM {quoted(f"{name}_versions")}
            WHERE coalesce(dw_start_date <= {self._variable}, true)
              AND (dw_is_current OR dw_end_date > {self._variable} - INTERVAL 1 SECOND)
            """)

    def refresh(self, versions: DataFrame) -> None:
        """Replace the underlying versions without changing the as-of timestamp."""
        versions.drop(*self._hidden).createOrReplaceTempView(
            quoted(f"{self.name}_versions")
        )

    def at(self, as_of: datetime) -> DataFrame:
        """Set the view's timestamp to ``as_of`` and return the view as a DataFrame."""
        self.spark.sql(f"SET VAR {self._variable} = {instant_sql(as_of)}")
        return self.spark.table(quoted(self.name))
