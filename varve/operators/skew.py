"""Hot key detection and salted joins for skewed data.

Sampling only affects how work is distributed. Results do not depend on which keys are detected.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.functions.names import quoted
from varve.session import create_control_table
from varve.sources.scratch import store

HOT_KEY_ROWS_SETTING = "spark.varve.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 100_000
MAX_BROADCAST_ROWS = 200_000
# Salt buckets are hash-partitioned, so use several small ones per task to balance the load.
PIECES_PER_TASK = 8

_SAMPLED_PER_KEY = 40


@dataclass(frozen=True)
class FrequentKeys:
    """A key set of any size, with its ``count`` and estimated ``_key_rows`` per ``_key_hash``."""

    keys: Sequence[str] = ()
    row_counts: DataFrame | None = None
    count: int = 0

    def __bool__(self) -> bool:
        return self.count > 0

    def marked(self, rows: DataFrame) -> DataFrame:
        """Add the estimated row count ``_key_rows``, which is null for infrequent keys."""
        return join_on_key_hash(
            rows, self.keys, broadcast_if_small(self.row_counts, self.count)
        )

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` by key frequency and return ``(infrequent, frequent)``."""
        marked_df = self.marked(rows)
        is_infrequent = F.isnull("_key_rows")
        return marked_df.filter(is_infrequent).drop("_key_rows"), marked_df.filter(
            ~is_infrequent
        ).drop("_key_rows")


# For data known to have few rows per key, such as one row per key and batch.
NO_HOT_KEYS = FrequentKeys()


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the minimum row count at which a key is split across tasks."""
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))


def salt_bucket_count(spark: SparkSession) -> Column:
    """Return a key's salt bucket count, which grows with ``_key_rows`` until all tasks are used."""
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    tasks_needed = (
        f"least(_key_rows / {get_hot_key_threshold(spark)}, {num_partitions})"
    )
    return F.expr(f"nvl2(_key_rows, int(ceil({PIECES_PER_TASK} * {tasks_needed})), 1)")


def broadcast_if_small(rows: DataFrame, count: int) -> DataFrame:
    """Broadcast narrow ``rows`` if ``count`` is small. Otherwise AQE handles any join skew."""
    return F.broadcast(rows) if count <= MAX_BROADCAST_ROWS else rows


def join_on_key_hash(
    rows: DataFrame, keys: Sequence[str], lookup_df: DataFrame
) -> DataFrame:
    """Left join ``lookup_df`` by matching its ``_key_hash`` to the hash of ``keys``."""
    return rows.join(lookup_df, _key_hash(keys) == F.col("_key_hash"), "left").drop(
        "_key_hash"
    )


def find_frequent_keys(
    rows: DataFrame, keys: Sequence[str], min_rows: int
) -> FrequentKeys:
    """Sample the key columns to find all keys with an estimated ``min_rows`` rows or more."""
    fraction = min(1.0, _SAMPLED_PER_KEY / min_rows)
    sample = rows.select(_key_hash(keys).alias("_key_hash")).sample(fraction, seed=0)
    estimate = F.ceil(F.count("*") / fraction).alias("_key_rows")
    counts = (
        sample.groupBy("_key_hash").agg(estimate).filter(F.col("_key_rows") >= min_rows)
    )
    if len(collected := counts.take(MAX_BROADCAST_ROWS + 1)) > MAX_BROADCAST_ROWS:
        materialized = store(counts)
        return FrequentKeys(keys, materialized.rows, materialized.count)
    if not collected:
        return NO_HOT_KEYS
    schema = "_key_hash bigint, _key_rows bigint"
    return FrequentKeys(
        keys, create_control_table(rows.sparkSession, collected, schema), len(collected)
    )


def hot_keys(rows: DataFrame, keys: Sequence[str]) -> FrequentKeys:
    """Find the keys whose estimated row count reaches the hot key threshold."""
    return find_frequent_keys(rows, keys, get_hot_key_threshold(rows.sparkSession))


def spread_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    condition: Column | None = None,
    hot: FrequentKeys | None = None,
) -> DataFrame:
    """Equi-join by salting the hot keys of ``left`` and replicating only their ``right`` rows.

    Adaptive query execution (AQE) cannot split a skewed join whose other side is an aggregate on
    the same key, which is typical of lookups in this library.

    Args:
        keys: Join keys present on both sides. The result keeps the key columns of ``left``.
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        condition: An additional join condition on non-key columns.
        hot: Precomputed hot keys of ``left``, for example from its raw source table. If omitted,
            ``left`` is sampled.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join cannot be salted")
    hot = hot_keys(left, keys) if hot is None else hot
    join_keys = list(keys)
    if hot:
        left, right = _salt_join_sides(left, right, hot, "_salt")
        join_keys.append("_salt")
    aliases = {key: f"_right_{index}" for index, key in enumerate(join_keys)}
    predicates = [F.expr(f"{quoted(key)} = {alias}") for key, alias in aliases.items()]
    if condition is not None:
        predicates.append(condition)
    joined = left.join(right.withColumnsRenamed(aliases), predicates, how)
    return joined.drop("_salt", *aliases.values())


def grid_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_hot_keys: FrequentKeys,
    right_hot_keys: FrequentKeys,
) -> DataFrame:
    """Inner equi-join two DataFrames that may both have hot keys.

    A key that is hot on both sides is salted in two dimensions, so each pair of rows matches in
    exactly one grid cell.
    """
    if right_hot_keys:
        right, left = _salt_join_sides(right, left, right_hot_keys, "_grid_column")
        keys = [*keys, "_grid_column"]
    return spread_join(left, right, keys, "inner", hot=left_hot_keys).drop(
        "_grid_column"
    )


def _salt_join_sides(
    salted: DataFrame, copied: DataFrame, hot: FrequentKeys, name: str
) -> tuple[DataFrame, DataFrame]:
    """Assign one salt to each ``salted`` row and replicate ``copied`` rows for every key salt."""
    num_buckets = salt_bucket_count(salted.sparkSession)
    # Unlike a random salt, this hash is stable across task retries. Including the partition ID
    # also distributes exact duplicate rows.
    row_hash = F.hash(F.spark_partition_id(), *map(quoted, salted.columns))
    cast_keys = {
        key: F.col(key).try_cast(salted.schema[key].dataType) for key in hot.keys
    }
    salted = hot.marked(salted.withColumn(name, row_hash)).withColumn(
        name, F.pmod(name, num_buckets)
    )
    exploded_salts = F.explode(F.sequence(F.lit(0), num_buckets - 1)).alias(name)
    copied = hot.marked(copied.withColumns(cast_keys)).select("*", exploded_salts)
    return salted.drop("_key_rows"), copied.drop("_key_rows")


def _key_hash(keys: Sequence[str]) -> Column:
    return F.xxhash64(*map(quoted, keys))
