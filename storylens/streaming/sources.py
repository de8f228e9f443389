"""Streaming reads of the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storylens.schemas import PURCHASE_PATHS, WEB_EVENTS


def _is_folder(spark: SparkSession, path: str) -> bool:
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark._jsc.hadoopConfiguration())
    return files.exists(place) and files.getFileStatus(place).isDirectory()


def table_stream(spark: SparkSession, folder: str, name: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """New files of table ``name`` as a stream.

    The table is the folder ``<folder>/<name>.parquet``, partitioned or not, or
    else the files ``<folder>/<name>*.parquet``.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_folder(spark, f"{folder}/{name}.parquet"):
        return reader.parquet(f"{folder}/{name}.parquet")
    return reader.option("pathGlobFilter", f"{name}*.parquet").parquet(folder)


def event_stream(spark: SparkSession, folder: str, **kw) -> DataFrame:
    return table_stream(spark, folder, "web_events", WEB_EVENTS, **kw)


def path_load_stream(spark: SparkSession, folder: str, **kw) -> DataFrame:
    return table_stream(spark, folder, "path_loads", PURCHASE_PATHS, **kw)
