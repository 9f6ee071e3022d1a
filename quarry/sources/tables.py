"""Reading the raw tables a job receives.

Each table is one Parquet dataset named ``<name>.parquet`` inside a data
folder. Reads are lazy and column selection is left to Catalyst, so every
scan only reads the columns and row groups the query needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Lazily read table ``name`` from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))
