"""Row hashing and key serialisation.

The *compatible* functions follow a common SQL warehouse convention: concatenate values with a
separator, skip nulls, and hash as UTF-16. This makes ``('a', null)`` and ``(null, 'a')`` collide,
so loaders use a separate digest for change detection and store ``exact_hash`` by default.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, TimestampNTZType, TimeType

from varve.functions.times import format_time_of_day, format_timestamp_millis
from varve.layout import SEPARATOR
from varve.spec import Floats

HASH_LENGTH = 40


def to_compatible_string(value: Column, data_type: DataType) -> Column:
    """Format a value for compatible hashing: times to milliseconds, floats to four decimals."""
    if isinstance(data_type, TimestampNTZType):
        return format_timestamp_millis(value)
    if isinstance(data_type, TimeType):
        return format_time_of_day(value)
    if isinstance(data_type, BooleanType):
        return value.cast("int").cast("string")
    return value.cast(Floats.ROUND.stored_type(data_type)).try_cast("string")


def to_compatible_strings(df: DataFrame, names: Sequence[str]) -> list[Column]:
    """Apply ``to_compatible_string`` to each named column."""
    return [
        to_compatible_string(F.col(name), df.schema[name].dataType) for name in names
    ]


def concat_with_trailing_separator(
    values: Sequence[Column], separator: str = SEPARATOR
) -> Column:
    """Concatenate non-null strings with a separator after each. Values are not escaped."""
    return F.concat_ws(separator, *values, F.lit(""))


def compatible_hash(
    values: Sequence[Column], separator: str = SEPARATOR, trailing: bool = True
) -> Column:
    """Hash the concatenated strings as UTF-16LE, with an optional ``trailing`` separator."""
    text = (
        concat_with_trailing_separator(values, separator)
        if trailing
        else F.concat_ws(separator, *values)
    )
    return _truncated_sha256(F.encode(text, "UTF-16LE"))


def business_key_hash(values: Sequence[Column], separator: str = SEPARATOR) -> Column:
    """Hash a system code and business key without a trailing separator."""
    return compatible_hash(values, separator, trailing=False)


def exact_hash(values: Sequence[Column]) -> Column:
    """Hash values, preserving null positions, column boundaries and full precision."""
    return _truncated_sha256(
        F.to_json(F.array(*[value.try_cast("string") for value in values]))
    )


def comparison_digest_sql(expressions: Sequence[str]) -> str:
    """Build SQL for a 128-bit digest used for null-safe comparison of the expressions."""
    # xxhash64 skips nulls, so add a null indicator after each value.
    hash_args = "".join(f", {expr}, {expr} IS NULL" for expr in expressions)
    return f"struct(xxhash64(1{hash_args}) AS high, xxhash64(2{hash_args}) AS low)"


def _truncated_sha256(content: Column) -> Column:
    # Uppercase via hex/unhex: `upper` takes seconds to initialise its case tables in each JVM.
    return F.hex(F.unhex(F.substring(F.sha2(content, 256), 1, HASH_LENGTH)))
