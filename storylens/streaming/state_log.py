"""An upsert log for streaming aggregates.

A stateful aggregation in ``update`` mode emits, per micro-batch, the new
absolute value of every key the batch touched.  :func:`log_batch` stores
those rows under ``batches/batch_id=<n>``; a replayed batch overwrites its
own folder with the same rows, which makes the sink exactly-once.
:func:`latest` reads the newest value per key.

:func:`compact` writes the newest values of all keys up to a batch as a
base (``bases/upto=<n>``); readers then take the newest base plus only the
batches after it, so reading stays bounded however long the stream runs.
Nothing is deleted: older folders are simply no longer read.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def numbered_children(spark: SparkSession, path: str, prefix: str) -> list[int]:
    hpath, fs = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    out = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            out.append(int(name[len(prefix):]))
    return sorted(out)


def log_batch(batch: DataFrame, batch_id: int, log_path: str) -> None:
    batch.write.mode("overwrite").parquet(os.path.join(log_path, "batches", f"batch_id={batch_id}"))


def _newest(rows: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
    return newest.select(*keys, *[F.col("_v").getField(c).alias(c) for c in values])


def latest(spark: SparkSession, log_path: str, schema, keys: list[str]) -> DataFrame:
    """Newest logged row of every key (keys may be NULL; NULL is one key)."""
    values = [c for c in schema.fieldNames() if c not in keys and c != "batch_id"]
    bases = numbered_children(spark, os.path.join(log_path, "bases"), "upto=")
    batches_path = os.path.join(log_path, "batches")
    with_id = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
    if numbered_children(spark, batches_path, "batch_id="):
        batches = spark.read.schema(with_id).parquet(batches_path)
    else:
        batches = spark.createDataFrame([], with_id)
    if bases:
        upto = bases[-1]
        base = spark.read.schema(schema).parquet(os.path.join(log_path, "bases", f"upto={upto}"))
        rows = base.withColumn("batch_id", F.lit(upto).cast("long")).unionByName(
            batches.where(F.col("batch_id") > F.lit(upto))
        )
    else:
        rows = batches
    return _newest(rows, keys, values)


def compact(spark: SparkSession, log_path: str, schema, keys: list[str]) -> int | None:
    """Writes the newest value of every key up to the newest logged batch as
    a base; returns that batch id (``None`` when nothing is logged)."""
    ids = numbered_children(spark, os.path.join(log_path, "batches"), "batch_id=")
    if not ids:
        return None
    upto = ids[-1]
    current = latest(spark, log_path, schema, keys)
    current.write.mode("overwrite").parquet(os.path.join(log_path, "bases", f"upto={upto}"))
    return upto


def start_upserts(agg: DataFrame, log_path: str, checkpoint: str, trigger: dict | None = None):
    """Starts ``agg`` (a streaming aggregation) writing its updates to the log."""
    writer = (
        agg.writeStream.outputMode("update")
        .foreachBatch(lambda df, bid: log_batch(df, bid, log_path))
        .option("checkpointLocation", checkpoint)
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
