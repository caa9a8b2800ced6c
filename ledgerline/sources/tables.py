"""Reading the stored tables.

Each table is one Parquet dataset ``<data_dir>/<name>.parquet``. It is read
with its declared schema, so Parquet column pruning and filter pushdown apply
and no schema inference runs on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))


def sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sellers")


def order_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_versions")


def order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_items")


def feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_lines")
