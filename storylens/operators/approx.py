"""Approximate aggregates with stated error bounds.

* Distinct readers and sessions use HyperLogLog++ sketches
  (``approx_count_distinct``), merged across tasks like any partial
  aggregate; the relative standard deviation is an argument.
* Quantiles use Spark's mergeable quantile summaries (``percentile_approx``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storylens.functions import clean_section, param_int, param_string
from storylens.operators.events import day_window
from storylens.operators.stories import traffic_rows
from storylens.operators.traffic import production_views


def approx_story_users(events: DataFrame, run_date: dt.date, days: int = 30, rsd: float = 0.01) -> DataFrame:
    """Per story: exact page views and estimated distinct readers (30-day report traffic)."""
    rows = traffic_rows(events, *day_window(run_date, days))
    return rows.groupBy("article_id").agg(
        F.count(F.lit(1)).alias("pageviews"),
        F.approx_count_distinct("user_pseudo_id", rsd).alias("users_approx"),
    )


def approx_section_sessions(events: DataFrame, run_date: dt.date, days: int = 90, rsd: float = 0.005) -> DataFrame:
    """Per cleaned section: estimated distinct sessions of production story views."""
    rows = production_views(events, *day_window(run_date, days)).where(param_string("page_level") == "story")
    session = F.when(
        F.col("user_pseudo_id").isNotNull() & param_int("ga_session_id").isNotNull(),
        F.struct(F.col("user_pseudo_id"), param_int("ga_session_id")),
    )
    return rows.groupBy(clean_section(param_string("page_section")).alias("page_section")).agg(
        F.approx_count_distinct(session, rsd).alias("sessions_approx")
    )


def approx_top_stories(events: DataFrame, run_date: dt.date, k: int = 20, days: int = 30) -> DataFrame:
    """The ``k`` most-viewed stories with their view counts.

    Counts are exact per-story partial aggregates (zero error, within any
    stated bound); only the ``k`` largest reach the final sort.
    """
    rows = production_views(events, *day_window(run_date, days)).select(
        param_int("article_id").alias("article_id")
    ).where(F.col("article_id").isNotNull())
    counts = rows.groupBy("article_id").agg(F.count(F.lit(1)).alias("views_approx"))
    top = counts.orderBy(F.desc("views_approx"), F.asc("article_id")).limit(k)
    # At most k rows remain, so a global window is cheap.
    w = Window.orderBy(F.desc("views_approx"), F.asc("article_id"))
    return top.select(F.row_number().over(w).alias("rank"), "article_id", "views_approx")


def approx_days_before_quantiles(paths: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per purchase day: approximate deciles and quartiles of the day offsets."""
    levels = [0.1, 0.25, 0.5, 0.75, 0.9]
    q = F.percentile_approx("days_before_purchase", levels, accuracy)
    agg = paths.groupBy("purchase_date").agg(q.alias("q"))
    names = ["q10", "q25", "q50", "q75", "q90"]
    return agg.select("purchase_date", *[F.col("q")[i].cast("bigint").alias(n) for i, n in enumerate(names)])
