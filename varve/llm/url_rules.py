"""Match URLs against allow and block rules using a sort-merge range join.

Reversing a host's labels maps it and all its subdomains to one key interval, e.g. keys prefixed
with ``org.example.``. The key space is range-partitioned evenly by URL count, and each rule is
replicated to the ranges its interval overlaps. Each range is then scanned once in sorted order,
keeping a stack of enclosing hosts. A host's rule paths form nested intervals in the same way.

Neither table is broadcast, so both may be large. URL keys are salted with a row hash, so a heavily
skewed host spans several ranges. A task only holds the rules for the hosts on its stack.
"""

from bisect import bisect_right

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from varve.llm.columns import PassthroughColumns
from varve.llm.tasks import (
    Batches,
    map_batches,
    map_texts,
    get_shuffle_partitions,
    to_valid_utf8,
)

ALLOW = "allow"
BLOCK = "block"

_URL_PATTERN = "://([^/?#]*)([^?#]*)"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_SAMPLES_PER_RANGE = 100
_MAX_BOUND_LENGTH = 300


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, ranges: int | None = None
) -> DataFrame:
    """Add the ``host``, ``path``, matching ``rule`` and ``verdict`` for each ``url``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#`` and is ASCII-lowercased.
    The path follows it up to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.

    A rule matches its host and all subdomains when its path is a prefix of the URL's path. The rule
    with the longest combined host and path wins, with ties broken by longer host, then ``block``.
    If no rule matches, ``rule`` is null and the verdict is ``default``. All rows are preserved,
    including duplicates. Input columns are preserved unless replaced by one of the four new ones.

    Args:
        rules: DataFrame of ``host``, ``path`` and ``verdict``. A null path matches every path.
            Rules with a null host or verdict are ignored.
        ranges: Number of range partitions. Defaults to the session's shuffle partition count.
    """
    spark = pages.sparkSession
    url = F.coalesce(to_valid_utf8("url"), F.lit(""))
    host = _ascii_lower(F.regexp_extract(url, _URL_PATTERN, 1))
    passthrough = PassthroughColumns(
        pages, host=host, path=F.regexp_extract(url, _URL_PATTERN, 2)
    )
    salt = F.hex(
        F.hash(
            *[f.name for f in passthrough.rows.schema if _is_hash_key_type(f.dataType)]
        )
    )
    urls = passthrough.rows.withColumn(
        "key", F.concat(_reversed_host_key(F.col("host")), F.lit("/"), salt)
    )
    keyed_rules = (
        rules.select(
            _ascii_lower(to_valid_utf8("host")).alias("host"),
            F.coalesce(to_valid_utf8("path"), F.lit("")).alias("path"),
            F.col("verdict").cast("string"),
        )
        .dropna()
        .withColumn("key", _reversed_host_key(F.col("host")))
    )

    bounds = spark.sparkContext.broadcast(
        _sample_range_bounds(urls, ranges or get_shuffle_partitions(spark))
    )

    def get_range_id(key: Column) -> Column:
        def search_bounds(keys: list[str]) -> pa.Array:
            return pa.array([bisect_right(bounds.value, k) for k in keys], pa.int32())

        return map_texts(spark, search_bounds, "int", key)

    # Host keys end with ".", and "/" is the next ASCII character, giving an exclusive upper bound.
    upper_bound = F.expr("concat(left(key, char_length(key) - 1), '/')")
    rule_ranges = keyed_rules.withColumns(
        {"low": get_range_id(F.col("key")), "high": get_range_id(upper_bound)}
    )
    replicated_rules = rule_ranges.withColumn(
        "range", F.explode(F.sequence("low", "high"))
    ).drop("low", "high")
    combined_df = urls.withColumn("range", get_range_id(F.col("key"))).unionByName(
        replicated_rules, True
    )
    sorted_df = combined_df.repartitionById(
        len(bounds.value) + 1, "range"
    ).sortWithinPartitions("key", "path", F.col("verdict") == BLOCK, "verdict")
    output_schema = StructType(list(sorted_df.schema)).add("rule", "string")
    matched_df = map_batches(sorted_df, _match_sorted_range, output_schema)
    output_cols = {name: F.col(name) for name in ("host", "path", "rule")}
    return passthrough.restore(
        matched_df, **output_cols, verdict=F.coalesce("verdict", F.lit(default))
    )


class HostRules:
    """Path prefix rules for a single host. Rules must be added in sorted path order."""

    def __init__(self, key: str, host: str):
        self.key = key
        self._host = host
        self._paths: list[str] = []
        self._verdicts: list[str] = []
        self._enclosing: list[int] = []

    def add(self, path: str, verdict: str) -> None:
        """Add a rule, overriding any earlier rule with the same path."""
        if self._paths and self._paths[-1] == path:
            self._verdicts[-1] = verdict
            return
        self._enclosing.append(self._innermost(path))
        self._paths.append(path)
        self._verdicts.append(verdict)

    def longest(self, path: str) -> tuple[str, str] | None:
        """Return the rule name and verdict of the longest prefix match for ``path``, or None."""
        index = self._innermost(path)
        return (
            (self._host + self._paths[index], self._verdicts[index])
            if index >= 0
            else None
        )

    def _innermost(self, path: str) -> int:
        index = bisect_right(self._paths, path) - 1
        while index >= 0 and not path.startswith(self._paths[index]):
            index = self._enclosing[index]
        return index


def _match_sorted_range(batches: Batches) -> Batches:
    """Match URLs to rules within one sorted range. Input rows with a non-null verdict are rules."""
    stack: list[HostRules] = []
    for batch in batches:
        rule_names, verdicts = [], []
        columns = batch.select(["key", "host", "path", "verdict"]).to_pydict().values()
        for key, host, path, verdict in zip(*columns):
            while stack and not key.startswith(stack[-1].key):
                stack.pop()
            if verdict is not None:
                if not stack or stack[-1].key != key:
                    stack.append(HostRules(key, host))
                stack[-1].add(path, verdict)
                continue
            matches = filter(None, (rules.longest(path) for rules in reversed(stack)))
            rule_name, verdict = max(
                matches, key=lambda rule: len(rule[0]), default=(None, None)
            )
            rule_names.append(rule_name)
            verdicts.append(verdict)
        urls = batch.filter(batch["verdict"].is_null())
        verdict_index = batch.column_names.index("verdict")
        result = urls.set_column(
            verdict_index, "verdict", pa.array(verdicts, pa.string())
        )
        yield result.append_column("rule", pa.array(rule_names, pa.string()))


def _sample_range_bounds(urls: DataFrame, ranges: int) -> list[str]:
    """Sample keys that split the URLs about evenly. Affects only partitioning, not results."""
    fraction = min(1.0, ranges * _SAMPLES_PER_RANGE / max(1, urls.count()))
    sample = urls.sample(fraction, seed=0).select(
        F.left("key", F.lit(_MAX_BOUND_LENGTH))
    )
    keys = sorted(sample.toArrow().column(0).to_pylist())
    return sorted({keys[len(keys) * i // ranges] for i in range(1, ranges) if keys})


def _reversed_host_key(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, _UPPER_CASE, _UPPER_CASE.lower())


def _is_hash_key_type(data_type) -> bool:
    """Return whether a column of this type is hashable and likely to have high cardinality."""
    return data_type.typeName() in (
        "string",
        "integer",
        "long",
        "timestamp",
        "timestamp_ntz",
    )
