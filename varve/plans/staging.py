"""Ingestion jobs: staging tables, archives, schema enforcement and file layouts."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from varve.functions.names import quoted
from varve.loaders.presets import loader_for
from varve.operators.columns import (
    NAME_STYLES,
    conform,
    rename_by_position,
    apply_name_style,
    without_technical_columns,
)
from varve.operators.rows import union_by_name
from varve.plans.inputs import (
    LANDING_ORDER,
    SCHEMAS,
    SITE_KEY,
    Inputs,
    create_manual_context,
    create_warehouse,
)
from varve.session import run_concurrently
from varve.sources.archive import DatedArchive
from varve.sources.clustered import (
    target_file_count,
    get_file_key_ranges,
    write_even,
    write_ordered,
)
from varve.sources.folders import create_work_folder
from varve.sources.query import evaluate_query
from varve.sources.table import CURRENT, PART_COLUMN, QUARANTINE

STAGED_SITE_COLUMNS = """
    site_no bigint, title string, region string, address_1 string, address_2 string,
    floor_area double, opened date"""

ORDERS_WITH_CUSTOMERS = """
    SELECT o_orderkey AS order_key, o_orderdate AS order_date, o_totalprice AS total_price,
           c_name AS customer_name, n_name AS nation_name
    FROM orders
    LEFT JOIN (SELECT * FROM customer LEFT JOIN nation ON c_nationkey = n_nationkey) AS customers
           ON o_custkey = c_custkey
"""

DECLARED_ASSET_COLUMNS = """
    system_code varchar(10) NOT NULL, asset_number varchar(10) NOT NULL, asset_name varchar(50),
    installed_on date, purchase_price decimal(12,2), notes varchar(4000)"""

# Write even small tables to enough files to allow parallel reads and file skipping.
MIN_FILES = 16


def load_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the site staging table, renaming columns and replacing upstream audit columns."""
    loader = loader_for(
        "stage",
        create_warehouse(spark),
        "stage.site",
        columns=STAGED_SITE_COLUMNS,
        keys=["site_no"],
        newest_by=LANDING_ORDER,
        sources=["site_stage"],
    )
    source_df = without_technical_columns(Inputs(spark, data_dir)["site_stage"])
    renamed_df = rename_by_position(
        source_df, source_df.columns, [*LANDING_ORDER, *loader.spec.names]
    )
    loader.run(renamed_df, create_manual_context())
    return loader.read()


def load_stage_from_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the result of a SQL query that enriches orders with customer and nation names."""
    inputs = Inputs(spark, data_dir)
    loader = loader_for(
        "stage",
        create_warehouse(spark),
        "stage.order",
        columns="""
            order_key bigint, order_date timestamp_ntz, total_price double, customer_name string,
            nation_name string""",
        keys=["order_key"],
        sources=["orders", "customer", "nation"],
    )
    tables = {name: inputs[name] for name in loader.spec.sources}
    with evaluate_query(spark, ORDERS_WITH_CUSTOMERS, tables) as source_df:
        loader.run(source_df, create_manual_context())
    return loader.read().drop("dw_update_date")


def archive_extract(inputs: Inputs, extract_name: str) -> DatedArchive:
    """Write an extract to a new archive, partitioned by batch date."""
    root = create_work_folder(inputs.spark, "archive")
    archive = DatedArchive(inputs.spark, root.path, extract_name, SCHEMAS[extract_name])
    archive.write(inputs[extract_name], F.col("batch_at"))
    return archive


def read_dated_orc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the asset extracts by date, then read each date partition back from its path."""
    archive = archive_extract(Inputs(spark, data_dir), "asset_extracts")
    return archive.restore(archive.days(), "archive_date")


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write asset rows that match the declared schema and quarantine the rest with reasons.

    Returns each row's cast date and price, and the columns that failed validation.
    """
    target_schema = StructType.fromDDL(DECLARED_ASSET_COLUMNS)
    assets_df = (
        Inputs(spark, data_dir)["asset_extracts"]
        .select("row_id", *target_schema.names)
        .distinct()
    )
    validated_df = conform(assets_df, target_schema).withColumn(
        "is_valid", F.col("failed_columns") == ""
    )
    table = create_warehouse(spark).table("stage.asset", validated_df.schema)
    partition = F.when(F.col("is_valid"), CURRENT).otherwise(QUARANTINE)
    table.overwrite(
        validated_df.withColumn(PART_COLUMN, partition), [CURRENT, QUARANTINE]
    )
    output_columns = (
        "row_id",
        "installed_on",
        "purchase_price",
        "failed_columns",
        "is_valid",
    )
    return table.read().select(*output_columns)


def format_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the links in each naming style and report the column names and non-null counts."""
    links_df = Inputs(spark, data_dir)["link_extracts"]
    root = create_work_folder(spark, "styles")

    def write_and_profile_columns(style: str) -> DataFrame:
        apply_name_style(links_df, style).write.parquet((root / style).path)
        stored_df = spark.read.parquet((root / style).path)
        column_stats = [
            F.struct(
                F.lit(style).alias("style"),
                F.lit(position).alias("column_no"),
                F.lit(source_name).alias("source_name"),
                F.lit(stored_name).alias("stored_name"),
                F.count(quoted(stored_name)).alias("filled_rows"),
            )
            for position, (source_name, stored_name) in enumerate(
                zip(links_df.columns, stored_df.columns), 1
            )
        ]
        return stored_df.agg(F.array(*column_stats).alias("columns")).select(
            F.inline("columns")
        )

    return union_by_name(
        run_concurrently(
            spark, *[partial(write_and_profile_columns, style) for style in NAME_STYLES]
        )
    )


def write_clustered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write sites clustered by key and postings evenly distributed, and return per-file stats."""
    inputs = Inputs(spark, data_dir)
    root = create_work_folder(spark, "layout")

    def write_and_profile_files(
        table_name: str, write_fn: Callable, min_files: int
    ) -> DataFrame:
        df = inputs[table_name]
        path = (root / table_name).path
        row_count = df.count()
        write_fn(df, path, files=target_file_count(row_count, min_files))
        file_stats_df = get_file_key_ranges(
            spark.read.schema(df.schema).parquet(path), "site_id"
        )
        return file_stats_df.select(
            F.lit(table_name).alias("table_name"),
            "*",
            F.lit(row_count).cast("bigint").alias("table_rows"),
        )

    # Range boundaries are sampled, so double the file count to keep files as small as an even split.
    write_by_site_key = partial(write_ordered, order=SITE_KEY)
    return union_by_name(
        run_concurrently(
            spark,
            partial(
                write_and_profile_files,
                "site_versions",
                write_by_site_key,
                2 * MIN_FILES,
            ),
            partial(write_and_profile_files, "posting_extracts", write_even, MIN_FILES),
        )
    )
