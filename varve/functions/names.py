"""Build expressions and SQL fragments from column names."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def column(value: Column | str) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def string_literal_sql(text: str) -> str:
    """Build a SQL string constant, hex-encoded so it needs no escaping under any parser setting."""
    return f"string(X'{text.encode().hex()}')"


def any_null_sql(names: Iterable[str]) -> str:
    """Build a SQL predicate that is true if any named column is null."""
    return " OR ".join(f"{quoted(name)} IS NULL" for name in names)


def any_null(names: Iterable[str]) -> Column:
    """Return a boolean column that is true if any named column is null."""
    return F.expr(any_null_sql(names))


def fields_equal_null_safe(left: str, right: str, names: Iterable[str]) -> Column:
    """Compare the named fields of two structs using null-safe equality."""
    conditions = [f"{left}.{quoted(name)} <=> {right}.{quoted(name)}" for name in names]
    return F.expr(" AND ".join(conditions) or "true")


def list_differing_fields(left: str, right: str, names: Iterable[str]) -> Column:
    """Return a comma-separated list of the named fields that differ between two structs."""
    return F.concat_ws(
        ",",
        *[F.when(~fields_equal_null_safe(left, right, [name]), name) for name in names],
    )
