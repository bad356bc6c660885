"""Shard a corpus evenly by bytes, tokens and rows, keeping duplicate texts in the same shard.

Uses the dot-product heuristic from Panigrahy et al., "Heuristics for Vector Bin Packing" (2011):
in descending size order, each group of identical texts is assigned to the shard whose residual
capacity has the highest dot product with the group's demand.

The few groups large enough to skew a shard are assigned first, on the driver. The rest are hashed
into buckets (the ``lane`` column). One task packs each bucket into its share of the remaining
capacity, so balancing every bucket also balances the shards overall.
"""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varve.llm.columns import PassthroughColumns
from varve.llm.groups import explode_salts, salt, collect_salts, with_position
from varve.llm.tasks import prepare_session
from varve.sources.scratch import store

# Weight of each dimension in the dot product. Balancing bytes takes priority when they conflict.
WEIGHTS = {"size": 256.0, "tokens": 32.0, "rows": 1.0}
GROUPS_PER_BUCKET = 4_096
# Groups with at most this many rows are never split.
MAX_UNSPLIT_ROWS = 64

# Floor for the large-group threshold, as a fraction of a shard. Bounds the number of large groups.
_MIN_LARGE_GROUP_SHARE = 1 / 4_096
_PLACEMENT_SCHEMA = "group_key binary, salts array<int>, shard int"


def add_shard_metrics(
    documents: DataFrame, token_count: Column | None = None
) -> DataFrame:
    """Add the columns required by ``assign_shards``, replacing any with the same names.

    ``size`` is the UTF-8 byte length of ``text`` plus one for a separator, ``tokens`` defaults to
    its word count, and ``group_key`` is its MD5 digest. Null text is treated as empty.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return documents.withColumns(
        {
            "size": F.octet_length(text).cast("long") + 1,
            "tokens": (
                F.regexp_count(text, F.lit(r"\S+"))
                if token_count is None
                else token_count
            ),
            "group_key": F.unhex(F.md5(text)),
        }
    )


def assign_shards(
    df: DataFrame, num_shards: int, groups_per_bucket: int = GROUPS_PER_BUCKET
) -> DataFrame:
    """Assign each row a zero-based ``shard`` and a consecutive ``slot`` in it, in shuffled order.

    Rows with the same ``group_key`` share a shard, unless the group exceeds both
    ``MAX_UNSPLIT_ROWS`` and a shard's byte capacity. Null sizes count as 0, and null keys form one
    group. Ties are broken by group key, then lowest shard. Duplicate rows each get their own slot.
    Existing ``shard`` and ``slot`` columns are replaced and all others are preserved. Empty input
    returns an empty DataFrame.
    """
    passthrough = PassthroughColumns(
        df,
        group_key=F.coalesce(F.col("group_key").cast("binary"), F.lit(b"")),
        size=F.coalesce(F.col("size").cast("long"), F.lit(0)),
        tokens=F.coalesce(F.col("tokens").cast("long"), F.lit(0)),
        rows=F.lit(1),
        order=F.xxhash64("doc_id", "group_key"),
        salt=salt(F.monotonically_increasing_id()),
    )
    stored = store(passthrough.rows, **{name: f"sum({name})" for name in WEIGHTS})
    capacity = np.array([(stored.figures[name] or 1) / num_shards for name in WEIGHTS])
    with store(_aggregate_groups(stored.rows, capacity[0])) as groups:
        placements = _place(groups, capacity, num_shards, groups_per_bucket)
        sharded = store(
            stored.rows.join(explode_salts(placements), ["group_key", "salt"])
        )
    stored.discard()
    positioned_df = with_position(sharded.rows, sharded.count, ["shard"], ["order"])
    return passthrough.restore(
        positioned_df, shard=F.col("shard"), slot=F.col("position")
    )


def write_shards(
    sharded_df: DataFrame, path: str, rows_per_file: int = 100_000
) -> None:
    """Write Parquet partitioned by shard, with one file per block of consecutive slots."""
    blocks = sharded_df.withColumn("block", F.expr(f"slot DIV {rows_per_file}"))
    sorted_df = blocks.repartition("shard", "block").sortWithinPartitions(
        "shard", "block", "slot"
    )
    sorted_df.write.partitionBy("shard", "block").parquet(path)


def place_by_dot_product(demands: np.ndarray, residual: np.ndarray) -> np.ndarray:
    """Return the bin index for each row of ``demands``, updating ``residual`` in place.

    Only the byte residual can go negative, so a bin with too many rows can still be chosen when it
    is short of bytes.
    """
    min_residual = np.array([-np.inf, 0, 0])
    weighted = demands * list(WEIGHTS.values())
    bins = np.zeros(len(demands), np.int32)
    for item in np.argsort(-(weighted * demands).sum(axis=1), kind="stable"):
        bins[item] = best_bin = (residual @ weighted[item]).argmax()
        residual[best_bin] = np.maximum(
            residual[best_bin] - demands[item], min_residual
        )
    return bins


def _aggregate_groups(df: DataFrame, shard_bytes: float) -> DataFrame:
    """Aggregate demand per group, splitting oversized groups by salt."""
    demands = [F.sum(name).alias(name) for name in WEIGHTS]
    totals = df.groupBy("group_key").agg(*demands)
    # Safe to collect: there are fewer oversized groups than shards.
    oversized = totals.filter(
        (F.col("size") > shard_bytes) & (F.col("rows") > MAX_UNSPLIT_ROWS)
    )
    oversized_keys = [row.group_key for row in oversized.collect()]
    split_id = (
        F.when(F.col("group_key").isin(oversized_keys), F.col("salt"))
        .otherwise(0)
        .alias("piece")
    )
    return df.groupBy("group_key", split_id).agg(*demands, collect_salts())


def _place(
    groups: DataFrame, capacity: np.ndarray, num_shards: int, groups_per_bucket: int
) -> DataFrame:
    spark = groups.sparkSession
    num_buckets = max(1, ceil(groups.count() / groups_per_bucket))
    threshold = max(1 / (8 * num_buckets), _MIN_LARGE_GROUP_SHARE)
    is_large = (
        F.greatest(*[F.col(name) / c for name, c in zip(WEIGHTS, capacity.tolist())])
        > threshold
    )

    residual = np.ones((num_shards, len(WEIGHTS)))
    large_groups, demands = _compute_demands(
        groups.filter(is_large).toArrow(), capacity
    )
    large_placements = _append_shard_column(
        large_groups, place_by_dot_product(demands, residual)
    )
    residual_share = np.maximum(residual, 1e-12)
    residual_share /= residual_share.sum(axis=0)

    def pack_bucket(bucket: pa.Table) -> pa.Table:
        bucket, demands = _compute_demands(bucket, capacity)
        return _append_shard_column(
            bucket, place_by_dot_product(demands, residual_share * demands.sum(axis=0))
        )

    prepare_session(spark)
    bucketed_df = groups.withColumn(
        "lane", F.pmod(F.xxhash64("group_key", "piece"), num_buckets)
    )
    small_placements = (
        bucketed_df.filter(~is_large)
        .groupBy("lane")
        .applyInArrow(pack_bucket, _PLACEMENT_SCHEMA)
    )
    return small_placements.unionByName(
        spark.createDataFrame(large_placements, small_placements.schema)
    )


def _compute_demands(
    groups: pa.Table, capacity: np.ndarray
) -> tuple[pa.Table, np.ndarray]:
    """Return the groups in deterministic order and their demands as fractions of shard capacity."""
    groups = groups.sort_by([("group_key", "ascending"), ("piece", "ascending")])
    return (
        groups,
        np.column_stack([groups[name].to_numpy() for name in WEIGHTS]) / capacity,
    )


def _append_shard_column(groups: pa.Table, shard_ids: np.ndarray) -> pa.Table:
    return groups.select(["group_key", "salts"]).append_column(
        "shard", pa.array(shard_ids)
    )
