"""Intermediate tables in the folder that all machines of the cluster share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storylens.sources.checkpoints import shared_folder, stored

__all__ = ["keyed", "read_table", "shared_folder", "stored", "unused_name"]


def keyed(df: DataFrame, row: str) -> DataFrame:
    """The stored rows of ``df``, each with a number of its own in the column ``row``."""
    return stored(df.withColumn(row, F.monotonically_increasing_id()), "keyed")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, or a longer one if a column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name += "_"
    return name
