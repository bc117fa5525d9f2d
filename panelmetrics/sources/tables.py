"""Reading the input tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` (one Parquet file or folder) in ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Lazily read table ``name`` from ``data_dir``; projections and filters
    applied later are pushed into the Parquet scan."""
    return spark.read.parquet(table_path(data_dir, name))


def raw_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw layer as already stored: one row per (report_date, county_fips)."""
    return read_table(spark, data_dir, "raw_counts")


def case_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered feed lines, one row per CSV line with every cell as text."""
    return read_table(spark, data_dir, "case_reports")


def feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery manifest: one row per delivered or announced feed file."""
    return read_table(spark, data_dir, "feed_files")


def feed_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered feed files themselves: one row per file with its whole text."""
    return read_table(spark, data_dir, "feed_csv")
