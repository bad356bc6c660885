"""Temporarily override Spark session configuration during a test."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

from varve.operators.skew import HOT_KEY_ROWS_SETTING
from varve.operators.temporal_joins import LONG_HISTORY_SETTING

LOW_THRESHOLD_CONF = {HOT_KEY_ROWS_SETTING: "15", LONG_HISTORY_SETTING: "6"}


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
