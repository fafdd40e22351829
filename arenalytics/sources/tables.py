"""Reading the raw tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arenalytics import schemas as S


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` stored as ``<folder>/<name>.parquet``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table of a source folder."""
    return spark.read.parquet(table_path(folder, name))


def read_raw_events(spark: SparkSession, folder: str) -> DataFrame:
    """Raw client events, one row per delivered event."""
    return read_table(spark, folder, S.RAW_EVENTS)


def read_raw_installs(spark: SparkSession, folder: str) -> DataFrame:
    """Raw install attribution rows."""
    return read_table(spark, folder, S.RAW_INSTALLS)


def read_raw_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Raw ad spend lines."""
    return read_table(spark, folder, S.RAW_SPEND)
