"""Jobs and reports for a physical asset data warehouse, built on the rest of the library.

Every job takes ``(spark, data_dir)``, reads the Parquet tables described in ``inputs`` and
returns a DataFrame. Jobs that write data use a new warehouse under ``spark.checkpoint.dir``.

Each job module has a companion ``<jobs>_sql`` module of DuckDB reference queries that share no
logic with the jobs. The tests validate each job's output against its reference query.
"""
