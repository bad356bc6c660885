"""A warehouse: published tables and their logs under one root folder."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from varve.sources.folders import Folder
from varve.sources.logs import CheckLog, LoadLog
from varve.sources.table import Table
from varve.sources.views import (
    is_history_table,
    register_point_in_time_view,
    register_table_view,
)


class Warehouse:
    """A stateless warehouse handle. All state needed to resume a load is stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Folder(spark, root)
        self.log = LoadLog(self.root / "load_log")
        self.check_log = CheckLog(self.root / "check_log")

    def table(self, name: str, schema: StructType, keys: Sequence[str] = ()) -> Table:
        """Return a handle to the named table, such as ``mart.asset``, which need not exist yet."""
        return Table(self._table_folder(name), schema, keys)

    def find(self, name: str) -> Table | None:
        """Open a table by name without needing its spec, or return None if it does not exist."""
        return Table.open(self._table_folder(name))

    def save(self, name: str, df: DataFrame) -> Table:
        """Overwrite a table with ``df``, without running checks or writing a log entry."""
        table = self.table(name, df.schema)
        table.overwrite(df)
        return table

    def create_views(self) -> list[str]:
        """Register a temporary view for every table and return the view names.

        ``mart.asset`` becomes ``mart_asset``. A history table also gets ``mart_asset_as_of``, which
        shows rows as of the session variable ``mart_asset_as_of_at``, or current rows if it is null.
        """
        views = []
        for name in (self.root / "tables").names():
            if table := self.find(name):
                views.append(re.sub(r"\W", "_", name))
                register_table_view(table, views[-1])
                if is_history_table(table):
                    views.append(
                        register_point_in_time_view(table, f"{views[-1]}_as_of").name
                    )
        return views

    def _table_folder(self, name: str) -> Folder:
        if not re.fullmatch(r"[^\W_][\w.-]*", name):
            raise ValueError(f"{name!r} cannot be the name of a table")
        return self.root / "tables" / name
