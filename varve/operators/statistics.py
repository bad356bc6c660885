"""Column statistics and sketches for profiling a feed before it is loaded.

Each requires a single scan and shuffles only fixed-size sketches.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from varve.functions.names import quoted
from varve.session import create_control_table

SKETCH_SCHEMA = """
    piece string, column_name string, row_count bigint, null_count bigint, distinct_values binary,
    max_length bigint
"""

_DISTINCT_SKETCH_BITS = 14  # Gives a standard error of 0.8%.


def build_column_sketches(df: DataFrame, group_col: Column) -> DataFrame:
    """Build one ``SKETCH_SCHEMA`` row per column and ``group_col`` value, such as a source file."""
    map_entries = []
    for field in df.schema:
        name = quoted(field.name)
        hash_expr = f"if({name} IS NULL, NULL, xxhash64({name}))"
        max_length = (
            f"max(length({name}))" if isinstance(field.dataType, StringType) else "NULL"
        )
        summary = F.expr(f"""struct(
                count(*) AS row_count,
                count(*) - count({name}) AS null_count,
                hll_sketch_agg({hash_expr}, {_DISTINCT_SKETCH_BITS}) AS distinct_values,
                bigint({max_length}) AS max_length
            )""")
        map_entries += [F.lit(field.name), summary]
    by_group = df.groupBy(group_col.alias("_piece")).agg(
        F.create_map(map_entries).alias("summaries")
    )
    by_column = by_group.select(
        "_piece", F.explode("summaries").alias("column_name", "summary")
    )
    return by_column.selectExpr("_piece AS piece", "column_name", "summary.*")


def merge_column_sketches(
    sketches: DataFrame, column_names: Sequence[str]
) -> DataFrame:
    """Merge sketches into per-column statistics. Only ``distinct_estimate`` is approximate."""
    columns_df = create_control_table(
        sketches.sparkSession, zip(column_names), "column_name string"
    )
    agg_exprs = (
        "coalesce(sum(row_count), 0) AS row_count",
        "coalesce(sum(null_count), 0) AS null_count",
        "hll_sketch_estimate(hll_union_agg(distinct_values, true)) AS distinct_estimate",
        "max(max_length) AS max_length",
    )
    all_columns_df = sketches.unionByName(columns_df, allowMissingColumns=True)
    return all_columns_df.groupBy("column_name").agg(*map(F.expr, agg_exprs))


def find_heavy_hitters(
    df: DataFrame, keys: Sequence[str], threshold_divisor: int = 1_000
) -> DataFrame:
    """Find keys in at least ``1 / threshold_divisor`` of the rows using a frequent-items sketch.

    Returns ``keys``, ``estimated_rows`` and the exact ``total_rows``, with no false negatives.
    Counts are never underestimated, and the error is less than a quarter of the threshold.
    """
    key_schema = df.select(*keys).schema
    sketch_df = df.select(F.to_json(F.struct(*keys)).alias("key")).agg(
        F.expr(
            f"approx_top_k(key, {2 * threshold_divisor}, {12 * threshold_divisor}) AS candidates"
        ),
        F.count("*").alias("total_rows"),
    )
    candidates = sketch_df.select(F.inline("candidates"), "total_rows")
    return (
        candidates.filter(F.col("count") * threshold_divisor >= F.col("total_rows"))
        .withColumn("key", F.from_json("item", key_schema))
        .select("key.*", F.col("count").alias("estimated_rows"), "total_rows")
    )
