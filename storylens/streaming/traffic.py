"""Streaming traffic counts: per day and story, per minute, per hour."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storylens.config import NONPRODUCTION_MARKERS, PAGE_VIEW
from storylens.functions import is_production_url, param_int, param_string
from storylens.streaming.state_log import latest, start_upserts

# How long state is kept for a key after its time has passed; rows later
# than this (by event time or export day) would no longer be counted.
DEFAULT_LATENESS = "7 days"


def _paths(root: str) -> tuple[str, str]:
    return os.path.join(root, "log"), os.path.join(root, "checkpoint")


def _page_views(events: DataFrame) -> DataFrame:
    return events.where(F.col("event_name") == PAGE_VIEW)


# ---------------------------------------------------------------- per day and story

STORY_GRAIN = T.StructType(
    [
        T.StructField("event_day", T.DateType()),
        T.StructField("article_id", T.LongType()),
        T.StructField("user_pseudo_id", T.StringType()),
        T.StructField("ga_session_id", T.LongType()),
        T.StructField("n", T.LongType()),
    ]
)


def story_traffic_updates(events: DataFrame, lateness: str = DEFAULT_LATENESS, markers=NONPRODUCTION_MARKERS) -> DataFrame:
    """Views per day, story, reader and session, kept in streaming state.

    This grain is what exact distinct counts need; state for a day is
    dropped once the export has moved ``lateness`` past it.
    """
    rows = _page_views(events).where(is_production_url(param_string("full_url"), markers)).select(
        "event_day",
        F.col("event_day").cast("timestamp").alias("day_ts"),
        param_int("article_id").alias("article_id"),
        "user_pseudo_id",
        param_int("ga_session_id").alias("ga_session_id"),
    )
    return (
        rows.withWatermark("day_ts", lateness)
        .groupBy("day_ts", "event_day", "article_id", "user_pseudo_id", "ga_session_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .drop("day_ts")
    )


def start_story_traffic(events: DataFrame, root: str, trigger: dict | None = None, **kw):
    log, ckpt = _paths(root)
    return start_upserts(story_traffic_updates(events, **kw), log, ckpt, trigger)


def story_traffic_result(spark: SparkSession, root: str) -> DataFrame:
    """Current per-day, per-story page views, sessions and readers."""
    grain = latest(spark, _paths(root)[0], STORY_GRAIN, ["event_day", "article_id", "user_pseudo_id", "ga_session_id"])
    return grain.groupBy("event_day", "article_id").agg(
        F.sum("n").cast("bigint").alias("pageviews"),
        F.countDistinct("user_pseudo_id", "ga_session_id").alias("sessions"),
        F.countDistinct("user_pseudo_id").alias("users"),
    )


# ---------------------------------------------------------------- per minute

MINUTE_GRAIN = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("user_pseudo_id", T.StringType()),
        T.StructField("n", T.LongType()),
    ]
)


def _window_start(seconds: int):
    unit = seconds * 1_000_000
    return F.timestamp_micros(F.col("event_timestamp") - F.pmod("event_timestamp", F.lit(unit)))


def minute_traffic_updates(events: DataFrame, lateness: str = DEFAULT_LATENESS) -> DataFrame:
    rows = _page_views(events).select(_window_start(60).alias("window_start"), "user_pseudo_id")
    return (
        rows.withWatermark("window_start", lateness)
        .groupBy("window_start", "user_pseudo_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def start_minute_traffic(events: DataFrame, root: str, trigger: dict | None = None, **kw):
    log, ckpt = _paths(root)
    return start_upserts(minute_traffic_updates(events, **kw), log, ckpt, trigger)


def minute_traffic_result(spark: SparkSession, root: str) -> DataFrame:
    """Current page views and distinct readers per minute of event time."""
    grain = latest(spark, _paths(root)[0], MINUTE_GRAIN, ["window_start", "user_pseudo_id"])
    return grain.groupBy("window_start").agg(
        F.sum("n").cast("bigint").alias("page_views"), F.count("user_pseudo_id").alias("users")
    )


# ---------------------------------------------------------------- non-production share per hour

HOUR_COUNTS = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("page_views", T.LongType()),
        T.StructField("nonproduction", T.LongType()),
    ]
)


def nonproduction_share_updates(events: DataFrame, lateness: str = DEFAULT_LATENESS, markers=NONPRODUCTION_MARKERS) -> DataFrame:
    rows = _page_views(events).select(
        _window_start(3600).alias("window_start"),
        (~is_production_url(param_string("full_url"), markers)).alias("nonprod"),
    )
    return (
        rows.withWatermark("window_start", lateness)
        .groupBy("window_start")
        .agg(F.count(F.lit(1)).alias("page_views"), F.count_if("nonprod").alias("nonproduction"))
    )


def start_nonproduction_share(events: DataFrame, root: str, trigger: dict | None = None, **kw):
    log, ckpt = _paths(root)
    return start_upserts(nonproduction_share_updates(events, **kw), log, ckpt, trigger)


def nonproduction_share_result(spark: SparkSession, root: str) -> DataFrame:
    """Current hourly page views, non-production views and their share."""
    counts = latest(spark, _paths(root)[0], HOUR_COUNTS, ["window_start"])
    return counts.withColumn("share", F.col("nonproduction") / F.col("page_views"))
