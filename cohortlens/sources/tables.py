"""Reading the raw exports from a folder of Parquet tables."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cohortlens.sources.schemas import RAW_TABLES


def table_path(data_dir: str, name: str) -> str:
    return posixpath.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw export with its declared schema (no inference)."""
    return spark.read.schema(RAW_TABLES[name]).parquet(table_path(data_dir, name))


def read_delivered(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw export with the declared types, but only the declared columns that its files hold."""
    path = table_path(data_dir, name)
    held = set(spark.read.parquet(path).columns)
    return spark.read.schema(StructType([f for f in RAW_TABLES[name] if f.name in held])).parquet(path)
