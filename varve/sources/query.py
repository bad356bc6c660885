"""Use a caller-supplied SQL query as the source of a load."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from varve.functions.names import quoted
from varve.sources.scratch import MaterializedRows, store


def evaluate_query(
    spark: SparkSession, sql: str, tables: Mapping[str, DataFrame] | None = None
) -> MaterializedRows:
    """Materialize a query so that the load, its rejects and its checks all see the same rows.

    The query may reference catalog tables and the DataFrames in ``tables`` by name. The latter
    are bound as CTEs scoped to this query, so existing session views are unaffected.
    """
    if not tables:
        return store(spark.sql(sql))
    bindings = {f"table_{index}": df for index, df in enumerate(tables.values())}
    ctes = ", ".join(
        f"{quoted(name)} AS (SELECT * FROM {{{placeholder}}})"
        for name, placeholder in zip(tables, bindings)
    )
    escaped_sql = sql.strip().rstrip(";").replace("{", "{{").replace("}", "}}")
    return store(
        spark.sql(f"WITH {ctes} SELECT * FROM (\n{escaped_sql}\n)", **bindings)
    )
