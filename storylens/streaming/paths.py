"""Purchase paths emitted continuously by a stream-stream join.

Purchases and non-subscriber article views of the event stream are joined
on the browser and the UTC day of the view, with the look-back as an
event-time range; each purchase is copied to the days it can reach, so a busy
device's views are spread over many state partitions.  Each pair is
emitted once, when the later of its two rows arrives; watermarks on both
sides let Spark drop views older than the look-back plus the allowed
lateness.  The Parquet file sink commits each micro-batch exactly once.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storylens.config import DAY_US, LOOKBACK_DAYS, PAGE_VIEW, PURCHASE
from storylens.functions import days_before, param_int, param_string
from storylens.schemas import PURCHASE_PATHS


def purchase_path_pairs(events: DataFrame, lookback_days: int = LOOKBACK_DAYS, lateness: str = "5 days") -> DataFrame:
    buyers = events.where((F.col("event_name") == PURCHASE) & F.col("user_pseudo_id").isNotNull()).select(
        F.col("user_pseudo_id").alias("p_user"),
        F.col("event_timestamp").alias("t_p"),
        F.timestamp_micros("event_timestamp").alias("ts_p"),
        F.date_format(F.try_to_date("event_date", "yyyyMMdd"), "yyyy-MM-dd").alias("purchase_date"),
    ).withWatermark("ts_p", lateness)

    def day(micros: Column) -> Column:
        return F.floor(micros / DAY_US).cast("bigint")

    buyers = buyers.withColumn("p_day", F.explode(F.sequence(day(F.col("t_p") - lookback_days * DAY_US), day(F.col("t_p")))))
    views = events.where((F.col("event_name") == PAGE_VIEW) & F.col("user_pseudo_id").isNotNull()).select(
        F.col("user_pseudo_id").alias("v_user"),
        F.col("event_timestamp").alias("t_v"),
        F.timestamp_micros("event_timestamp").alias("ts_v"),
        day(F.col("event_timestamp")).alias("v_day"),
        param_int("dti_id").alias("dti_id"),
        param_int("article_id").alias("article_id"),
        param_string("page_section").alias("section"),
        param_string("page_level").alias("page_level"),
    ).where(F.col("dti_id").isNull() & F.col("article_id").isNotNull()).withWatermark("ts_v", lateness)
    span = lookback_days * DAY_US
    cond = (
        (F.col("p_user") == F.col("v_user"))
        & (F.col("p_day") == F.col("v_day"))
        # bounds the state; a day more than needed, as clock changes shorten local days
        & (F.col("ts_v") >= F.col("ts_p") - F.expr(f"INTERVAL '{lookback_days + 1}' DAY"))
        & (F.col("ts_v") < F.col("ts_p"))
        & (F.col("t_v") >= F.col("t_p") - F.lit(span))
        & (F.col("t_v") < F.col("t_p"))
    )
    return buyers.join(views, cond, "inner").select(
        "purchase_date",
        days_before("t_v", "t_p").alias("days_before_purchase"),
        F.col("article_id").cast("string").alias("article_id"),
        "section",
        "page_level",
        F.col("p_user").alias("user_id"),
    )


def start_purchase_paths(events: DataFrame, root: str, trigger: dict | None = None, **kw):
    writer = (
        purchase_path_pairs(events, **kw)
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", os.path.join(root, "pairs"))
        .option("checkpointLocation", os.path.join(root, "checkpoint"))
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def purchase_paths_result(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(PURCHASE_PATHS).parquet(os.path.join(root, "pairs"))
