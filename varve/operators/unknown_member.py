"""The unknown member: the dimension row with key -1 that unmatched facts refer to."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegralType,
    StringType,
    StructType,
)

from varve.context import LoadContext
from varve.functions.times import instant
from varve.layout import UNKNOWN_KEY
from varve.operators.columns import build_audit_columns
from varve.operators.rows import delete_where
from varve.spec import TableSpec, UnknownMember, declared_length, strip_type_length

UNKNOWN_TEXT = "UNKNOWN"
UNKNOWN_CODE = "U"


def unknown_value(data_type: DataType, style: UnknownMember) -> int | str | None:
    """Return the unknown member's placeholder value for a declared column type."""
    if isinstance(strip_type_length(data_type), StringType):
        is_short = (declared_length(data_type) or len(UNKNOWN_TEXT)) < len(UNKNOWN_TEXT)
        return UNKNOWN_CODE if is_short else UNKNOWN_TEXT
    numeric_types = (
        (IntegralType, DecimalType) if style is UnknownMember.NUMBERS else IntegralType
    )
    return UNKNOWN_KEY if isinstance(data_type, numeric_types) else None


def has_reserved_key(spec: TableSpec) -> Column:
    """Return a predicate that matches rows with the unknown member's business key."""
    is_reserved = F.lit(True)
    for key in spec.keys:
        data_type = spec.declared[key].dataType
        value = F.col(key).try_cast(strip_type_length(data_type))
        is_reserved &= value == unknown_value(data_type, spec.unknown_member)
    return is_reserved


def build_unknown_row(
    spark: SparkSession,
    spec: TableSpec,
    schema: StructType,
    context: LoadContext,
    overrides: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Build the unknown member row for ``schema``: version 1, open-ended from the start of time."""
    values = {
        **{
            f.name: F.lit(unknown_value(f.dataType, spec.unknown_member))
            for f in spec.declared
        },
        **build_audit_columns(context),
        spec.surrogate_key: F.lit(UNKNOWN_KEY),
        "dw_version": F.lit(1),
        "dw_start_date": instant(context.start_of_time),
        "dw_end_date": instant(context.open_end),
        "dw_is_current": F.lit(True),
        "dw_is_deleted": F.lit(False),
        "dw_hash": F.lit(""),
        **(overrides or {}),
    }
    columns = [
        values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in schema
    ]
    return spark.range(0, 1, numPartitions=1).select(*columns)


def with_unknown_member(
    df: DataFrame, spec: TableSpec, context: LoadContext
) -> DataFrame:
    """Add the unknown row unless a row has surrogate key -1 already."""
    is_present = df.filter(F.col(spec.surrogate_key) == UNKNOWN_KEY).exists()
    unknown_df = build_unknown_row(df.sparkSession, spec, df.schema, context)
    return df.unionByName(unknown_df.filter(~is_present))


def with_true_unknown_member(
    df: DataFrame, spec: TableSpec, context: LoadContext
) -> DataFrame:
    """Remove rows that hold the unknown business key under another surrogate key, then add it."""
    has_key_conflict = has_reserved_key(spec) & (
        F.col(spec.surrogate_key) != UNKNOWN_KEY
    )
    return with_unknown_member(delete_where(df, has_key_conflict), spec, context)
