"""Parse and update JSON documents that may be malformed or truncated."""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from varve.functions.names import column

_ALLOW_DUPLICATE_KEYS_SETTING = "spark.sql.variant.allowDuplicateKeys"


def parse_json_object(text: Column | str) -> Column:
    """Parse text as a variant, returning null unless it is exactly one JSON object.

    Spark's parser ignores anything after the first value. To detect trailing content, the text is
    parsed both inside an array and as a field value; only a single value is valid in both.

    For duplicate keys, the last value is kept. Spark supports this only through a session-level
    setting, which this function enables as a side effect.
    """
    SparkSession.active().conf.set(_ALLOW_DUPLICATE_KEYS_SETTING, "true")
    text = column(text)
    array_wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    object_wrapped = F.try_parse_json(F.concat(F.lit('{"value":'), text, F.lit("}")))
    is_object = text.rlike(r"\A\s*\{") & object_wrapped.isNotNull()
    return F.when(is_object, F.try_variant_get(array_wrapped, "$[0]", "variant"))


def get_json_string(document: Column | str, path: str) -> Column:
    """Return the value at ``path`` as a string, or null if it is missing or null."""
    return F.try_variant_get(document, path, "string")


def get_json_integer(document: Column | str, path: str) -> Column:
    """Return the integer at ``path``, or null for anything else, including ``"1"`` and ``1.0``."""
    value_type = F.schema_of_variant(F.try_variant_get(document, path, "variant"))
    return F.when(value_type == "BIGINT", F.try_variant_get(document, path, "bigint"))


def set_json_field(document: Column | str, name: str, value: Column) -> Column:
    """Set a top-level field and return a JSON string. A null document is treated as empty."""
    fields = F.coalesce(column(document), F.parse_json(F.lit("{}"))).cast(
        "map<string,variant>"
    )
    other_fields = F.map_filter(fields, lambda key, _: key != name)
    return F.to_json(
        F.map_concat(F.create_map(F.lit(name), value.cast("variant")), other_fields)
    )
