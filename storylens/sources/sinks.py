"""Writing the job outputs as Parquet tables.

* Snapshot tables (the story reports) are replaced whole.
* Daily facts (purchase paths, enriched paths) and the running-totals
  snapshots are partitioned by a date column and written with *dynamic*
  partition overwrite: a load replaces exactly the partitions present in
  its rows, so a retried or repeated load of a day gives the same table
  instead of a second copy, and other days are never touched.
* Every write appends one row to a write log (``table_versions`` plus the
  run date the write was for), which the readiness checks read.  Guards
  compare run dates, not wall-clock days, so a late-evening run in one
  time zone can never count as the next day's write.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.sql import types as T

from storylens.schemas import TABLE_VERSIONS

WRITE_LOG = T.StructType(TABLE_VERSIONS.fields + [T.StructField("run_date", T.DateType())])


def replace_snapshot(df: DataFrame, path: str) -> None:
    """Replaces the table at ``path`` with ``df``."""
    df.write.mode("overwrite").parquet(path)


def load_partitions(df: DataFrame, path: str, partition_col: str) -> None:
    """Writes the ``partition_col`` partitions present in ``df``, replacing
    only those; an empty ``df`` changes nothing."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )


def append_daily(df: DataFrame, path: str, columns: list[str] | tuple[str, ...], partition_col: str) -> None:
    """Loads one day of rows, by column name, as that day's partition."""
    load_partitions(df.select(*columns), path, partition_col)


def log_write(
    spark: SparkSession,
    log_path: str,
    table_name: str,
    dataset: str,
    created: bool,
    row_count: int | None,
    run_date: dt.date,
    existing: DataFrame | None = None,
    at: dt.datetime | None = None,
) -> None:
    """Appends one row to the write log; ``at`` defaults to now (UTC).

    A write that did not create the table keeps the creation time found in
    ``existing`` (the log read so far), if any.
    """
    at = at or dt.datetime.now(dt.timezone.utc)
    millis = int(at.timestamp() * 1000)
    creation = at
    if not created and existing is not None:
        first = existing.where(F.col("table_name") == table_name).agg(F.min("creation_time")).first()[0]
        creation = first or at
    row = spark.createDataFrame([(table_name, dataset, creation, millis, row_count, run_date)], WRITE_LOG)
    row.coalesce(1).write.mode("append").parquet(log_path)
