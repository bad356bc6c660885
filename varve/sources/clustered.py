"""File layouts: dimensions clustered by key, and facts distributed evenly."""

from collections.abc import Collection, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS_PER_FILE = 4_000_000


def target_file_count(row_count: int, min_files: int = 1) -> int:
    """Return the target number of files for a table of this size."""
    return max(min_files, ceil(row_count / ROWS_PER_FILE))


def write_ordered(
    rows: DataFrame,
    path: str,
    order: Sequence[str],
    files: int,
    folders: Sequence[str] = (),
) -> None:
    """Write sorted files with disjoint ranges of ``order``, so a point lookup reads one file.

    ``folders`` lists the partition columns; the ranges are then disjoint within each partition.
    """
    sorted_df = rows.repartitionByRange(files, *order).sortWithinPartitions(
        *folders, *order
    )
    sorted_df.write.partitionBy(*folders).parquet(path)


def select_files_to_rewrite(
    existing_df: DataFrame,
    file: Column,
    touched_files: Collection,
    inserts_df: DataFrame,
    order: Sequence[str],
) -> list:
    """Return the smallest contiguous file range covering ``touched_files`` and ``inserts_df``.

    Rewriting only these files keeps all key ranges disjoint. ``file`` identifies the file that
    contains each existing row.
    """
    sort_key = F.struct(*order)
    file_starts_df = existing_df.groupBy(file.alias("file")).agg(
        F.min(sort_key).alias("place")
    )
    insert_bounds_df = inserts_df.agg(
        F.explode(F.array(F.min(sort_key), F.max(sort_key))).alias("place")
    ).dropna()
    bounds_df = file_starts_df.unionByName(insert_bounds_df, allowMissingColumns=True)
    sorted_df = bounds_df.repartition(1).sortWithinPartitions(
        "place", F.asc_nulls_last("file")
    )
    files = [row.file for row in sorted_df.select("file").collect()]
    affected_indices = [
        i
        for i, file_id in enumerate(files)
        if file_id is None or file_id in touched_files
    ]
    if not affected_indices:
        return []
    # An inserted row belongs to the last file whose range starts at or before its sort key.
    start_index = max(0, affected_indices[0] - (files[affected_indices[0]] is None))
    return [
        file_id
        for file_id in files[start_index : affected_indices[-1] + 1]
        if file_id is not None
    ]


def write_even(rows: DataFrame, path: str, files: int) -> None:
    """Write evenly sized files, using round-robin partitioning to avoid key skew."""
    rows.repartition(files).write.parquet(path)


def get_file_key_ranges(df: DataFrame, key: str) -> DataFrame:
    """Return ``file_name``, ``row_count`` and the min and max key for each file in a table scan."""
    return df.groupBy(F.col("_metadata.file_name").alias("file_name")).agg(
        F.count("*").alias("row_count"),
        F.min(key).alias(f"min_{key}"),
        F.max(key).alias(f"max_{key}"),
    )
