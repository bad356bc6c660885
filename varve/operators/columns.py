"""Column selection, renaming, type casting and audit columns."""

import re
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from varve.context import LoadContext
from varve.functions.names import quoted
from varve.functions.text import parse_strictly
from varve.functions.times import instant
from varve.spec import Floats, declared_length, strip_type_length

# Metadata columns from upstream loads, which are not copied into the next layer.
TECHNICAL_COLUMNS = (
    "is_row_current",
    "row_change_type",
    "row_hash_type",
    "row_start_date",
    "row_end_date",
    "session_no",
    "package_name",
    "load_date_time",
)


def split_name(name: str) -> list[str]:
    """Split a name into lowercase words at underscores, hyphens, spaces and camelCase boundaries."""
    parts = re.split(r"[\s_-]+|(?<=[a-z0-9])(?=[A-Z])|(?<=[A-Z])(?=[A-Z][a-z])", name)
    return [part.lower() for part in parts if part] or [name]


def _to_camel_case(name: str) -> str:
    first, *rest = split_name(name)
    return first + "".join(word.capitalize() for word in rest)


NAME_STYLES: dict[str, Callable[[str], str]] = {
    "none": lambda name: name,
    "camelCase": _to_camel_case,
    "kebabCase": lambda name: "-".join(split_name(name)),
    "snakeCase": lambda name: "_".join(split_name(name)),
    "upperCase": lambda name: " ".join(split_name(name)).upper(),
    "startCase": lambda name: " ".join(word.capitalize() for word in split_name(name)),
}


def require_columns(rows: DataFrame, columns: Iterable[str]) -> None:
    """Raise a ``ValueError`` listing any required columns that are missing from ``rows``."""
    existing = set(rows.columns)
    if missing := [name for name in columns if name not in existing]:
        raise ValueError(f"the source lacks the columns {', '.join(missing)}")


def rename_by_position(
    rows: DataFrame, old_names: Sequence[str], new_names: Sequence[str]
) -> DataFrame:
    """Select only ``old_names``, aliased to ``new_names``, which must be unique ignoring case."""
    name_counts = Counter(name.lower() for name in new_names)
    if duplicates := sorted(
        {name for name in new_names if name_counts[name.lower()] > 1}
    ):
        raise ValueError(f"several columns would be named {', '.join(duplicates)}")
    return rows.selectExpr(
        *[
            f"{quoted(a)} AS {quoted(b)}"
            for a, b in zip(old_names, new_names, strict=True)
        ]
    )


def apply_name_style(rows: DataFrame, style: str) -> DataFrame:
    """Rename every column using one of the ``NAME_STYLES``."""
    if style not in NAME_STYLES:
        raise ValueError(
            f"unknown style {style!r}; choose from {', '.join(NAME_STYLES)}"
        )
    return rename_by_position(
        rows, rows.columns, list(map(NAME_STYLES[style], rows.columns))
    )


def without_technical_columns(
    rows: DataFrame, columns: Sequence[str] = TECHNICAL_COLUMNS
) -> DataFrame:
    """Drop upstream metadata columns, regardless of their naming style."""
    excluded = [split_name(name) for name in columns]
    return rows.drop(*[name for name in rows.columns if split_name(name) in excluded])


def convert_floats(
    rows: DataFrame, float_policy: Floats, columns: Sequence[str] = ()
) -> DataFrame:
    """Round or truncate the given floating-point columns, or all of them by default.

    This prevents floating-point noise from being detected as a change.
    """
    fields = [rows.schema[name] for name in columns or rows.columns]
    target_fields = [
        StructField(f.name, float_policy.stored_type(f.dataType)) for f in fields
    ]
    return cast_to(rows, StructType(target_fields))


def cast_to(rows: DataFrame, declared: StructType) -> DataFrame:
    """Cast columns to their types in the ``declared`` schema, leaving other columns unchanged."""
    require_columns(rows, declared.names)
    types = {f.name: strip_type_length(f.dataType) for f in declared}
    cols_to_cast = [name for name in types if rows.schema[name].dataType != types[name]]
    return rows.withColumns(
        {name: F.col(quoted(name)).cast(types[name]) for name in cols_to_cast}
    )


def build_audit_columns(context: LoadContext) -> dict[str, Column]:
    """Build the audit columns: session number, package name and a single timestamp for the load."""
    return {
        "dw_session_no": F.lit(context.session_no),
        "dw_package_name": F.lit(context.package_name),
        "dw_update_date": instant(context.now),
    }


def with_audit_columns(rows: DataFrame, context: LoadContext) -> DataFrame:
    """Add the audit columns to every row."""
    return rows.withColumns(build_audit_columns(context))


def conform(rows: DataFrame, declared: StructType) -> DataFrame:
    """Enforce the declared types, lengths and nullability without failing on or truncating values.

    Invalid values become null. Each invalid row lists the affected columns, comma-separated, in
    ``failed_columns`` and keeps the original values of all declared columns in ``raw_values``.
    """
    validated_df = rows.withColumn(
        "failed_columns", find_invalid_columns(rows, declared)
    )
    raw_values = F.when(
        F.col("failed_columns") != "", F.struct(*map(quoted, declared.names))
    )
    cast_exprs = {f.name: _attempt(rows.schema[f.name], f).value for f in declared}
    return validated_df.withColumns({**cast_exprs, "raw_values": raw_values})


def find_invalid_columns(rows: DataFrame, declared: StructType) -> Column:
    """Return the comma-separated names of the columns that fail schema validation in each row."""
    require_columns(rows, declared.names)
    failures = [
        F.when(_attempt(rows.schema[f.name], f).failed, f.name) for f in declared
    ]
    return F.concat_ws(",", *failures)


class _CastResult(NamedTuple):
    value: Column
    failed: Column


def _attempt(source: StructField, target: StructField) -> _CastResult:
    raw = F.col(quoted(source.name))
    data_type = strip_type_length(target.dataType)
    if isinstance(source.dataType, StringType) and not isinstance(
        data_type, StringType
    ):
        raw = F.nullif(F.trim(raw), F.lit(""))
        value = parse_strictly(raw, data_type)
    else:
        value = raw.try_cast(data_type)
    if (max_length := declared_length(target.dataType)) is not None:
        value = F.when(F.length(value) <= max_length, value)
    failed = value.isNull() & raw.isNotNull() if target.nullable else value.isNull()
    return _CastResult(value, failed)
