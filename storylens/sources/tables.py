"""Reading the input tables.

Tables live in one folder, each as ``<folder>/<name>.parquet`` (a Parquet
file or a directory of them, possibly partitioned).  They are always read
with their declared schema: no inference pass over file footers, and a
file of another type fails the read instead of being coerced.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storylens.schemas import INPUT_SCHEMAS


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One of the known input tables, read with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(table_path(folder, name))


def web_events(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "web_events")


def path_loads(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "path_loads")


def enriched_loads(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "enriched_loads")


def path_totals(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "path_totals")


def table_versions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "table_versions")


def latest_value(df: DataFrame, col: str):
    """Largest value of one column (a one-row aggregate; only that column is read)."""
    return df.select(F.max(col).alias("m")).first()["m"]


def next_day(day: dt.date | None) -> dt.date | None:
    return None if day is None else day + dt.timedelta(days=1)
