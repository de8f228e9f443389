"""Reading and checking the stored running totals."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storylens.operators.attribution import latest_snapshot_before, snapshot_as_of


def totals_as_of(totals: DataFrame, day: dt.date) -> DataFrame:
    """The snapshot that was current on ``day``, rows and repeats unchanged."""
    return snapshot_as_of(totals, day)


def totals_drift(totals: DataFrame, paths: DataFrame, as_of: dt.date) -> DataFrame:
    """Summed daily buyer counts against lifetime distinct buyers per story.

    A buyer who read a story before purchases on two days counts twice in
    the totals and once in the lifetime figure; the difference is the drift.
    """
    snap = (
        totals.where((F.col("as_of_date") == F.lit(as_of)) & F.col("article_id").isNotNull())
        .groupBy("article_id")
        .agg(F.sum(F.coalesce("paths", F.lit(0))).cast("bigint").alias("paths"))
    )
    life = (
        paths.where(F.try_to_date("purchase_date", "yyyy-MM-dd") <= F.lit(as_of))
        .groupBy("article_id")
        .agg(F.countDistinct("user_id").alias("lifetime_buyers"))
    )
    j = snap.join(life, "article_id", "left")
    buyers = F.coalesce("lifetime_buyers", F.lit(0)).cast("bigint")
    return j.select("article_id", "paths", buyers.alias("lifetime_buyers"), (F.col("paths") - buyers).alias("drift"))


def totals_metadata_gaps(totals: DataFrame, stories: DataFrame, run_date: dt.date) -> DataFrame:
    """Stories of the newest snapshot before ``run_date`` stored without a headline,
    beside the metadata a story report gives them.  Nothing is written: totals
    keep the metadata of their first insertion."""
    snap = latest_snapshot_before(totals, run_date).where(
        F.col("article_id").isNotNull() & F.col("page_name").isNull()
    )
    s = stories.where(F.col("article_id").isNotNull()).select(
        F.col("article_id").cast("string").alias("s_id"),
        F.col("page_name").alias("report_page_name"),
        F.col("author").alias("report_author"),
        F.col("page_section").alias("report_section"),
    )
    j = snap.join(s, snap["article_id"] == s["s_id"], "left")
    return j.select(
        "article_id",
        F.col("author").alias("stored_author"),
        F.col("page_section").alias("stored_section"),
        "report_page_name",
        "report_author",
        "report_section",
    )
