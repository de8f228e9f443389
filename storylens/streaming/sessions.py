"""A live table of reading sessions.

Every micro-batch adds what its rows say about each session: first and last
instant, page views, latest story.  These add up in any order, so the stream needs no
state of its own, and a row may come as late as it likes.  A batch that is
replayed after a failure replaces its own rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storylens.config import PAGE_VIEW
from storylens.functions import is_production_url, param_int, param_string
from storylens.streaming.state_log import log_batch, numbered_children

#: A session is closed after so many microseconds without a row.
TIMEOUT_US = 1_800_000_000
KEYS = ["user_pseudo_id", "ga_session_id"]
PARTS = "user_pseudo_id string, ga_session_id bigint, first_us bigint, last_us bigint, pageviews bigint, last_story struct<since:bigint, article_id:bigint>"


def session_parts(events: DataFrame) -> DataFrame:
    """What these rows say about each session; rows without one form a group of their own."""
    viewed = (F.col("event_name") == PAGE_VIEW) & is_production_url(param_string("full_url"))
    rows = events.select(
        "user_pseudo_id", param_int("ga_session_id").alias("ga_session_id"), "event_timestamp", viewed.alias("viewed"), param_int("article_id").alias("article_id")
    )
    # the smallest pair is the latest story, of equally late ones the smallest
    story = F.when(F.col("viewed") & F.col("article_id").isNotNull(), F.struct((-F.col("event_timestamp")).alias("since"), "article_id"))
    return rows.groupBy(*KEYS).agg(
        F.min("event_timestamp").alias("first_us"), F.max("event_timestamp").alias("last_us"), F.count_if("viewed").alias("pageviews"), F.min(story).alias("last_story")
    )


def _merged(parts: DataFrame) -> DataFrame:
    return parts.groupBy(*KEYS).agg(F.min("first_us").alias("first_us"), F.max("last_us").alias("last_us"), F.sum("pageviews").alias("pageviews"), F.min("last_story").alias("last_story"))


def start_live_sessions(events: DataFrame, root: str, trigger: dict | None = None):
    """Start adding the rows of a stream of events to the sessions kept under ``root``."""
    writer = events.writeStream.foreachBatch(lambda batch, number: log_batch(session_parts(batch), number, root))
    writer = writer.option("checkpointLocation", os.path.join(root, "checkpoint"))
    return (writer.trigger(**trigger) if trigger else writer).start()


def _parts(spark: SparkSession, root: str) -> DataFrame:
    """The newest base and the batches after it."""
    bases = numbered_children(spark, os.path.join(root, "bases"), "upto=")
    upto = bases[-1] if bases else -1
    paths = [os.path.join(root, "bases", f"upto={upto}")] * bool(bases)
    paths += [os.path.join(root, "batches", f"batch_id={n}") for n in numbered_children(spark, os.path.join(root, "batches"), "batch_id=") if n > upto]
    return spark.read.schema(PARTS).parquet(*paths) if paths else spark.createDataFrame([], PARTS)


def compact_sessions(spark: SparkSession, root: str) -> None:
    """Put all logged batches together, so that reading stays quick; run it between batches."""
    if batches := numbered_children(spark, os.path.join(root, "batches"), "batch_id="):
        _merged(_parts(spark, root)).write.mode("overwrite").parquet(os.path.join(root, "bases", f"upto={batches[-1]}"))


def live_sessions_result(spark: SparkSession, root: str, timeout_us: int = TIMEOUT_US) -> DataFrame:
    """The sessions as they stand: time passes with the newest event of all, so a
    session closes though no row of its own arrives, and a late row opens it again."""
    sessions = _merged(_parts(spark, root))
    now = sessions.agg(F.max("last_us")).first()[0]
    return sessions.where("user_pseudo_id is not null and ga_session_id is not null").select(
        *KEYS, "first_us", "last_us", "pageviews", F.col("last_story.article_id").alias("last_article"),
        (F.col("last_us") + timeout_us <= F.lit(now)).alias("closed"),
    )
