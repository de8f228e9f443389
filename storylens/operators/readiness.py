"""Data-readiness checks: may a daily load run for a day?

Each check takes a DataFrame of candidate days (one column ``day``) and
answers with a join, so one day reproduces a daily guard and many days
list what a backfill still has to load.  Sources are reduced to their
distinct days before joining, which keeps every check a small job.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storylens.config import REPORT_TZ
from storylens.functions import iso_text_to_date, local_day


def candidate_days(spark: SparkSession, first: dt.date, last: dt.date) -> DataFrame:
    """One row per day of ``[first, last]``."""
    return spark.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day"))


def distinct_days(source: DataFrame, day_expr: Column, first: dt.date, last: dt.date) -> DataFrame:
    """Distinct days of ``source`` within ``[first, last]``."""
    return source.select(day_expr.alias("day")).where(F.col("day").between(F.lit(first), F.lit(last))).distinct()


def days_with_data(days: DataFrame, source: DataFrame, day_expr: Column) -> DataFrame:
    """Candidate days for which ``source`` has at least one row."""
    bounds = days.agg(F.min("day"), F.max("day")).first()
    if bounds[0] is None:
        return days
    present = distinct_days(source, day_expr, bounds[0], bounds[1])
    return days.join(present, "day", "left_semi")


def days_not_loaded(days: DataFrame, target: DataFrame, day_expr: Column) -> DataFrame:
    """Candidate days that ``target`` does not hold yet."""
    bounds = days.agg(F.min("day"), F.max("day")).first()
    if bounds[0] is None:
        return days
    present = distinct_days(target, day_expr, bounds[0], bounds[1])
    return days.join(present, "day", "left_anti")


def day_flags(days: DataFrame, source: DataFrame, day_expr: Column, name: str) -> DataFrame:
    """Adds a boolean column ``name``: does ``source`` hold the day?"""
    bounds = days.agg(F.min("day"), F.max("day")).first()
    present = distinct_days(source, day_expr, bounds[0], bounds[1]).withColumn(name, F.lit(True))
    return days.join(present, "day", "left").withColumn(name, F.coalesce(F.col(name), F.lit(False)))


def load_readiness(
    spark: SparkSession,
    events: DataFrame,
    paths: DataFrame,
    enriched: DataFrame,
    totals: DataFrame,
    first: dt.date,
    last: dt.date,
) -> DataFrame:
    """Per candidate day and target: is the source ready, is the day loaded,
    and so may a load run?"""
    days = candidate_days(spark, first, last)
    path_day = iso_text_to_date("purchase_date")
    ev = day_flags(days, events, F.col("event_day"), "events_ready")
    pa = day_flags(days, paths, path_day, "paths_ready")
    en = day_flags(days, enriched, F.col("purchase_date"), "enriched_done")
    newest = totals.agg(F.max("as_of_date")).first()[0]
    flags = ev.join(pa, "day").join(en, "day")

    def target(name: str, ready: Column, loaded: Column) -> DataFrame:
        return flags.select(
            "day",
            F.lit(name).alias("target"),
            ready.alias("source_ready"),
            loaded.alias("already_loaded"),
            (ready & ~loaded).alias("loadable"),
        )

    merged = F.lit(False) if newest is None else F.col("day") <= F.lit(newest)
    return (
        target("purchase_paths", F.col("events_ready"), F.col("paths_ready"))
        .unionByName(target("enriched_paths", F.col("paths_ready"), F.col("enriched_done")))
        .unionByName(target("running_totals", F.col("paths_ready"), merged))
    )


def snapshot_freshness(versions: DataFrame, tz: str = REPORT_TZ) -> DataFrame:
    """Per table and local day: number of writes, first and last write, and
    whether a write that day also created the table."""
    write_us = F.col("last_modified_time") * F.lit(1000)
    rows = versions.select(
        "table_name",
        local_day(write_us, tz).alias("day"),
        F.timestamp_millis("last_modified_time").alias("at"),
        local_day(F.unix_micros("creation_time"), tz).alias("created_day"),
    )
    return rows.groupBy("table_name", "day").agg(
        F.count(F.lit(1)).alias("writes"),
        F.min("at").alias("first_write"),
        F.max("at").alias("last_write"),
        F.coalesce(F.max(F.col("created_day") == F.col("day")), F.lit(False)).alias("created"),
    )
