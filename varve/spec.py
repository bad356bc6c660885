"""Warehouse table specifications: columns, keys and load options."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from enum import StrEnum
from functools import cached_property

from pyspark.sql.types import (
    CharType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    LongType,
    StringType,
    StructField,
    StructType,
    VarcharType,
)

from varve.context import LoadType

NO_LIMIT = 2**63 - 1


class Floats(StrEnum):
    """How floating-point columns are normalized before they are compared and stored."""

    KEEP = "keep"
    ROUND = "round"
    TRUNCATE = "truncate"

    def stored_type(self, data_type: DataType) -> DataType:
        """Return the storage type. Floats round half up to four decimals or truncate to a long."""
        if self is Floats.KEEP or not isinstance(data_type, FloatType | DoubleType):
            return data_type
        return DecimalType(20, 4) if self is Floats.ROUND else LongType()


class UnknownMember(StrEnum):
    """Which columns of the unknown member row are set to -1: integers only, or decimals too."""

    INTEGERS = "integers"
    NUMBERS = "numbers"


class Severity(StrEnum):
    """The severity of a check. Only a failed fatal check prevents a load from being published."""

    FATAL = "fatal"
    WARNING = "warning"
    INFO = "info"


@dataclass(frozen=True)
class RowLimits:
    """Inclusive bounds on the expected row count of a batch.

    A Delta batch may always be empty, and a snapshot may have up to ``snapshot_upper`` rows.
    """

    lower: int = 0
    upper: int = NO_LIMIT
    snapshot_upper: int = NO_LIMIT

    def bounds(self, load_type: LoadType) -> tuple[int, int]:
        """Return the minimum and maximum row counts allowed for this load type."""
        return (
            (0, self.upper)
            if load_type is LoadType.DELTA
            else (self.lower, self.snapshot_upper)
        )


def declared_length(data_type: DataType) -> int | None:
    """Return the length of a ``char`` or ``varchar`` type, or None for other types."""
    return data_type.length if isinstance(data_type, CharType | VarcharType) else None


def strip_type_length(data_type: DataType) -> DataType:
    """Map ``char`` and ``varchar`` to ``string`` so that values are never padded or truncated."""
    return data_type if declared_length(data_type) is None else StringType()


@dataclass(frozen=True)
class TableSpec:
    """The specification of a warehouse table.

    Attributes:
        name: The table's name in the warehouse and in the load log.
        columns: The source columns to store, as DDL. ``varchar(n)`` declares a length.
        keys: The business key columns.
        surrogate_key: The name of a generated key column, if the table has one.
        newest_by: Source columns used to deduplicate a batch, keeping the row with the highest
            value per key. Setting this also rejects rows with null keys. If omitted, the batch is
            loaded as is, and duplicate or null keys fail its checks.
        untracked: Columns that are stored but excluded from change detection.
        floats: How floating-point columns are stored.
        unknown_member: Adds an unknown member row with surrogate key -1 for unmatched facts.
        enforce_columns: Whether to reject rows that violate the declared types, lengths or
            nullability. Otherwise values are only cast.
        hash_separator: If set, stores the compatible row hash with this separator instead of
            the exact row hash.
        trailing_separator: Whether the input to the compatible row hash ends with the separator.
        cluster_by: Columns to sort the data files by.
        row_limits: The expected row count range of a batch.
        control_totals: Numeric columns whose sum over the active rows is logged with every load.
        statistics: Whether column statistics are refreshed after loading.
        severities: Severities by check name, overriding or extending the loader's defaults.
        sources: Upstream tables. This table is not loaded if any of them failed.
    """

    name: str
    columns: str
    keys: Sequence[str]
    surrogate_key: str | None = None
    newest_by: Sequence[str] = ()
    untracked: Sequence[str] = ()
    floats: Floats = Floats.KEEP
    unknown_member: UnknownMember | None = None
    enforce_columns: bool = False
    hash_separator: str | None = None
    trailing_separator: bool = True
    cluster_by: Sequence[str] = ()
    row_limits: RowLimits = RowLimits()
    control_totals: Sequence[str] = ()
    statistics: bool = False
    severities: Mapping[str, Severity] = field(default_factory=dict)
    sources: Sequence[str] = ()

    def __post_init__(self):
        object.__setattr__(self, "floats", Floats(self.floats))
        if self.unknown_member:
            object.__setattr__(
                self, "unknown_member", UnknownMember(self.unknown_member)
            )
        if isinstance(self.row_limits, Mapping):
            object.__setattr__(self, "row_limits", RowLimits(**self.row_limits))
        if not self.keys:
            raise ValueError(f"{self.name} needs a business key")
        if self.unknown_member and not self.surrogate_key:
            raise ValueError(
                f"{self.name} needs a surrogate key to have an unknown member"
            )

    @cached_property
    def declared(self) -> StructType:
        """The declared schema, with lengths preserved and floats mapped to their storage type."""
        schema = StructType.fromDDL(self.columns)
        referenced_columns = [*self.keys, *self.untracked, *self.control_totals]
        if missing := [name for name in referenced_columns if name not in schema.names]:
            raise ValueError(f"{self.name} does not declare {', '.join(missing)}")
        return StructType(
            [
                StructField(f.name, self.floats.stored_type(f.dataType), f.nullable)
                for f in schema
            ]
        )

    @property
    def names(self) -> list[str]:
        """The surrogate key, if there is one, and the declared columns."""
        return [*filter(None, [self.surrogate_key]), *self.declared.names]

    @property
    def source_columns(self) -> list[str]:
        """The columns required in a source batch."""
        return [*self.declared.names, *self.newest_by]

    @property
    def values(self) -> list[str]:
        """The declared non-key columns."""
        return [name for name in self.declared.names if name not in self.keys]

    @property
    def tracked(self) -> list[str]:
        """The columns used for change detection."""
        return [name for name in self.values if name not in self.untracked]

    def stored_schema(self, metadata_ddl: str) -> StructType:
        """The surrogate key, the declared columns and the ``bookkeeping`` columns (DDL)."""
        key_fields = (
            [StructField(self.surrogate_key, LongType())] if self.surrogate_key else []
        )
        payload_fields = [
            StructField(f.name, strip_type_length(f.dataType)) for f in self.declared
        ]
        metadata_fields = StructType.fromDDL(metadata_ddl)
        reserved_names = {f.name.lower() for f in [*key_fields, *metadata_fields]}
        if conflicts := [
            f.name for f in payload_fields if f.name.lower() in reserved_names
        ]:
            raise ValueError(
                f"{self.name} fills {', '.join(conflicts)} itself; rename the source's"
            )
        return StructType([*key_fields, *payload_fields, *metadata_fields])
