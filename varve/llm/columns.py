"""Pass input columns through an operator without name collisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class PassthroughColumns:
    """Gives input columns temporary aliases and adds an operator's ``working_columns``.

    Attributes:
        rows: A DataFrame with the aliased input columns and the working columns.
    """

    def __init__(self, rows: DataFrame, /, **working_columns: Column):
        self._names = {
            f"_carried_{index}": name for index, name in enumerate(rows.columns)
        }
        self.rows = rows.select("*", *working_columns.values()).toDF(
            *self._names, *working_columns
        )

    def restore(self, rows: DataFrame, /, **results: Column) -> DataFrame:
        """Restore the input columns and add ``results``, replacing columns of the same name."""
        names = {
            alias: name
            for alias, name in self._names.items()
            if name.lower() not in results
        }
        return rows.select(*map(F.col, names), *results.values()).toDF(
            *names.values(), *results
        )
