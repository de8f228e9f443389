"""Loading the daily event export into a day-partitioned event table.

Files are read with the declared schema; a file whose own schema differs
(another type, a missing column) fails the load instead of being coerced.
Rows that are not valid go to a quarantine table with a reason.  Valid
rows are written unchanged (nested values and parameter order included;
repeated rows stay repeated, since reports count them) as ``event_day``
partitions, replacing only the days loaded, so reloading a day leaves the
table as it was.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storylens.schemas import WEB_EVENTS
from storylens.sources.sinks import load_partitions


class SchemaMismatch(ValueError):
    """The export files do not have the declared schema."""


def _shape(dtype) -> str:
    return dtype.simpleString()


def check_export_schema(spark: SparkSession, path: str) -> None:
    """Raises :class:`SchemaMismatch` unless every file carries the declared columns and types."""

    def problems(file: str) -> list[str]:
        whole = file.rstrip("/").endswith(path.rstrip("/"))
        reader = spark.read if whole else spark.read.option("basePath", path)
        found = {f.name: f.dataType for f in reader.parquet(file).schema.fields}
        missing = [f"{file}: missing column {f.name}" for f in WEB_EVENTS.fields if f.name not in found]
        return missing + [
            f"{file}: {f.name}: {_shape(found[f.name])} instead of {_shape(f.dataType)}"
            for f in WEB_EVENTS.fields
            if f.name in found and _shape(found[f.name]) != _shape(f.dataType)
        ]

    with ThreadPoolExecutor(16) as pool:
        found = [x for file in pool.map(problems, spark.read.parquet(path).inputFiles()) for x in file]
    if found:
        raise SchemaMismatch("; ".join(found[:20]))


def invalid_reason(df: DataFrame | None = None) -> Column:
    """Why a row is rejected, or NULL for a valid row."""
    return (
        F.when(F.col("event_day").isNull(), F.lit("missing event_day"))
        .when(F.col("event_timestamp").isNull(), F.lit("missing event_timestamp"))
        .when(F.col("event_name").isNull(), F.lit("missing event_name"))
        .when(
            ~F.coalesce(F.col("event_date") == F.date_format("event_day", "yyyyMMdd"), F.lit(False)),
            F.lit("event_date does not match event_day"),
        )
    )


def read_export(spark: SparkSession, path: str) -> DataFrame:
    check_export_schema(spark, path)
    return spark.read.schema(WEB_EVENTS).parquet(path)


def valid_rows(export: DataFrame) -> DataFrame:
    return export.where(invalid_reason().isNull())


def quarantined_rows(export: DataFrame) -> DataFrame:
    return export.withColumn("reason", invalid_reason()).where(F.col("reason").isNotNull())


def load_export(spark: SparkSession, export_path: str, table_path: str, quarantine_path: str, load: str | None = None) -> None:
    """Validates the export and writes valid rows by day, invalid ones aside.

    Rejected rows are kept by ``load``, a new name unless one is given, so no
    load erases another's; repeating a load by its name replaces its own.
    """
    export = read_export(spark, export_path)
    tagged = export.withColumn("_reason", invalid_reason())
    load_partitions(tagged.where(F.col("_reason").isNull()).drop("_reason"), table_path, "event_day")
    bad = tagged.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    bad.withColumn("load", F.lit(load or uuid.uuid4().hex)).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("load").parquet(quarantine_path)
