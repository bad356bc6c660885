"""Normalise and parse raw strings from source systems."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    TimestampNTZType,
)

from varve.functions.names import column

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"

# Accepted format for each type. Spark's casts alone would also accept "2024-1" or "1e3".
_TYPE_PATTERNS = (
    (DateType, _DATE_PATTERN),
    (TimestampNTZType, _DATE_PATTERN + r"T[0-9]{2}:[0-9]{2}:[0-9]{2}"),
    (DecimalType, r"-?[0-9]+(\.[0-9]+)?"),
    (IntegralType, r"-?[0-9]+"),
)


def ascii_lower(text: Column | str) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def normalise_key(text: Column | str) -> Column:
    """Trim trailing spaces and lowercase A-Z to match a case-insensitive database collation."""
    return ascii_lower(F.rtrim(text))


def normalise_identifier(
    text: Column | str, placeholders: tuple[str, ...] = ("", "n/a")
) -> Column:
    """Trim and lowercase a serial number or GUID, replacing placeholders with null."""
    normalised = ascii_lower(F.trim(text))
    return F.when(~normalised.isin(*placeholders), normalised)


def parse_strictly(text: Column | str, data_type: DataType) -> Column:
    """Cast text to ``data_type``, returning null unless it exactly matches the type's format."""
    text = column(text)
    for type_class, pattern in _TYPE_PATTERNS:
        if isinstance(data_type, type_class):
            return F.when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))
    return text.try_cast(data_type)
