"""Master keys: one stable ID per entity across source systems and business key variants.

A registry maps the hash of a system code and business key to a master key. Several hashes may map
to the same master key, so an entity keeps its identity when its business key changes.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    IntegralType,
    TimestampNTZType,
    TimeType,
)

from varve.functions.hashing import (
    business_key_hash,
    to_compatible_string,
    to_compatible_strings,
)
from varve.functions.names import any_null
from varve.layout import SEPARATOR, UNKNOWN_KEY
from varve.operators.rows import accepted, with_reject_reason
from varve.operators.skew import FrequentKeys, spread_join
from varve.operators.surrogate_keys import deterministic_key

# Output column for unpivoted key values of each data type. Other types are stored as strings.
_VALUE_COLUMNS = {
    "bk_int": (IntegralType, "bigint"),
    "bk_date": (DateType, "date"),
    "bk_time": (TimeType, "string"),
    "bk_date_time": (TimestampNTZType, "timestamp_ntz"),
    "bk_string": (DataType, "string"),
}


@dataclass(frozen=True)
class KeyDomain:
    """A master key sequence and the business key columns used to look it up."""

    domain_key: int
    mk_column_name: str
    keys: Sequence[str]
    separator: str = SEPARATOR

    @classmethod
    def find(
        cls,
        domains: DataFrame,
        code: str,
        version: str,
        mk_column_name: str,
        keys: Sequence[str],
    ) -> "KeyDomain":
        """Look up a domain by code and version. Raise ``LookupError`` if it is not registered."""
        is_match = (F.col("domain_code") == code) & (F.col("domain_version") == version)
        domain_row = domains.filter(is_match).first()
        if domain_row is None:
            raise LookupError(
                f"version {version} of the key domain {code} is not registered"
            )
        return cls(domain_row.domain_key, mk_column_name, keys)

    def entries(self, registry: DataFrame) -> DataFrame:
        """Return this sequence's registry entries, with one ``mk_value`` per ``bk_hash``."""
        in_domain = (F.col("domain_key") == self.domain_key) & (
            F.col("mk_column_name") == self.mk_column_name
        )
        return (
            registry.filter(in_domain)
            .groupBy("bk_hash")
            .agg(F.max("mk_value").alias("mk_value"))
        )

    def labelled(self, df: DataFrame) -> DataFrame:
        """Add ``domain_key`` and ``mk_column_name`` to identify this sequence in the registry."""
        domain_key = F.lit(self.domain_key).cast("bigint")
        return df.withColumns(
            {"domain_key": domain_key, "mk_column_name": F.lit(self.mk_column_name)}
        )

    def hashed(self, df: DataFrame) -> DataFrame:
        """Add ``bk_hash``, which is null if the system code or any key column is null."""
        key_columns = ["system_code", *self.keys]
        key_hash = business_key_hash(
            to_compatible_strings(df, key_columns), self.separator
        )
        return df.withColumn("bk_hash", F.when(~any_null(key_columns), key_hash))

    def screened(self, df: DataFrame, systems: DataFrame) -> DataFrame:
        """Add ``system_key`` and ``bk_hash``, and reject null keys and unregistered systems."""
        joined = df.join(
            systems.select("system_code", "system_key"), "system_code", "left"
        )
        return with_reject_reason(
            self.hashed(joined),
            null_key=any_null(["system_code", *self.keys]),
            unknown_system=F.isnull("system_key"),
        )


def unpivot_key_columns(
    df: DataFrame, domain: KeyDomain, systems: DataFrame
) -> DataFrame:
    """Unpivot to one row per distinct business key and key column, with typed value columns."""

    def build_key_struct(name: str) -> Column:
        data_type = df.schema[name].dataType
        target = next(
            c
            for c, (type_, _) in _VALUE_COLUMNS.items()
            if isinstance(data_type, type_)
        )
        values = [
            (F.col(name) if column == target else F.lit(None))
            .cast(storage_type)
            .alias(column)
            for column, (_, storage_type) in _VALUE_COLUMNS.items()
        ]
        return F.struct(F.lit(name).alias("bk_column_name"), *values)

    key_strings = [
        to_compatible_string(F.col(k), df.schema[k].dataType).alias(k)
        for k in domain.keys
    ]
    distinct_keys = df.select("system_code", *key_strings).distinct()
    valid_keys = domain.labelled(accepted(domain.screened(distinct_keys, systems)))
    key_parts = F.inline(F.array(*map(build_key_struct, domain.keys)))
    return valid_keys.select(
        "bk_hash", "system_key", "domain_key", "mk_column_name", key_parts
    )


def build_registry_entries(
    validated: DataFrame, existing: DataFrame, max_key: int
) -> DataFrame:
    """Assign a new ``mk_value`` above ``max_key`` to each accepted, unregistered ``bk_hash``."""
    new_keys = (
        accepted(validated)
        .select("bk_hash")
        .distinct()
        .join(existing, "bk_hash", "left_anti")
    )
    return new_keys.withColumn("mk_value", deterministic_key(["bk_hash"], max_key))


def with_master_key(
    df: DataFrame,
    registry_entries: DataFrame,
    name: str,
    hot: FrequentKeys | None = None,
) -> DataFrame:
    """Look up each row's master key by ``bk_hash`` and add it as ``name``, or -1 if unmatched."""
    joined = spread_join(df, registry_entries, ["bk_hash"], hot=hot)
    return joined.withColumn(name, F.coalesce("mk_value", F.lit(UNKNOWN_KEY))).drop(
        "mk_value"
    )
