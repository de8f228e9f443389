"""Per-story buyer totals kept current as daily path loads stream in.

The state is the set of distinct (story, purchase day, buyer) keys, so a
day loaded twice adds nothing the second time.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storylens.functions import is_all_digits
from storylens.streaming.state_log import latest, start_upserts

GRAIN = T.StructType(
    [
        T.StructField("article_id", T.StringType()),
        T.StructField("purchase_date", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("n", T.LongType()),
    ]
)


def buyer_updates(paths: DataFrame) -> DataFrame:
    return (
        paths.where(is_all_digits("article_id"))
        .groupBy("article_id", "purchase_date", "user_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def start_running_totals(paths: DataFrame, root: str, trigger: dict | None = None):
    return start_upserts(
        buyer_updates(paths), os.path.join(root, "log"), os.path.join(root, "checkpoint"), trigger
    )


def running_totals_result(spark: SparkSession, root: str) -> DataFrame:
    """Per story: summed daily distinct buyers and the number of purchase days."""
    grain = latest(spark, os.path.join(root, "log"), GRAIN, ["article_id", "purchase_date", "user_id"])
    return grain.groupBy("article_id").agg(
        F.count("user_id").alias("paths"), F.countDistinct("purchase_date").alias("purchase_days")
    )
