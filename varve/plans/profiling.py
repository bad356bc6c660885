"""Sketch-based profiling of the posting feed to help choose a load strategy."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.functions.times import diff_in_seconds
from varve.operators.batches import estimate_key_churn
from varve.operators.statistics import find_heavy_hitters
from varve.plans.inputs import ASSET_KEY, Inputs, create_warehouse

LAG_QUANTILES = {"p50_lag": 0.5, "p95_lag": 0.95, "p99_lag": 0.99}
LAG_ACCURACY = 5_000  # A quantile's relative rank error is at most 1 / LAG_ACCURACY.


def refresh_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a copy of the postings, then refresh and return its column statistics."""
    table = create_warehouse(spark).save(
        "store.posting", Inputs(spark, data_dir)["posting_extracts"]
    )
    table.refresh_statistics()
    return table.statistics()


def approx_key_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many postings each snapshot adds and deletes, to guard against mass deletes."""
    inputs = Inputs(spark, data_dir)
    return estimate_key_churn(
        inputs["posting_extracts"], ["posting_id"], inputs.series()
    )


def approx_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate posting arrival lag in seconds per source system, to size the backfill window."""
    postings = Inputs(spark, data_dir).first_postings(
        "system_code", "posted_at", "batch_at"
    )
    lags = postings.dropna().withColumn("lag", diff_in_seconds("posted_at", "batch_at"))
    quantiles = F.percentile_approx("lag", list(LAG_QUANTILES.values()), LAG_ACCURACY)
    return lags.groupBy("system_code").agg(
        F.count("*").alias("postings"),
        *[quantiles[index].alias(name) for index, name in enumerate(LAG_QUANTILES)],
        F.max("lag").alias("max_lag"),
    )


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find assets that account for at least 0.1% of posting rows, such as catch-all assets."""
    postings = Inputs(spark, data_dir)["posting_extracts"]
    return find_heavy_hitters(postings.dropna(subset=ASSET_KEY), ASSET_KEY)
