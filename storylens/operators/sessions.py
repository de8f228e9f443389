"""Reusable tables of sessions and readers, and the way from reading to buying."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storylens.config import PAGE_VIEW, PURCHASE
from storylens.functions import clean_section, is_production_url, param_int, param_string


def _is_production_view(url: Column) -> Column:
    return (F.col("event_name") == PAGE_VIEW) & is_production_url(url)


def session_table(events: DataFrame) -> DataFrame:
    """One row per session (browser and session number) with its time span,
    production page views, landing and exit page, login and purchases.

    Pauses and midnight don't split a session.  Pages viewed at the same
    instant are taken in the order of their URLs.
    """
    url = param_string("full_url")
    rows = events.where(F.col("user_pseudo_id").isNotNull()).select(
        "user_pseudo_id",
        param_int("ga_session_id").alias("ga_session_id"),
        "event_timestamp",
        F.when(_is_production_view(url), url).alias("url"),
        param_int("article_id").alias("article_id"),
        param_int("dti_id").isNotNull().alias("logged_in"),
        (F.col("event_name") == PURCHASE).alias("purchase"),
    )
    viewed = F.col("url").isNotNull()
    first = F.min(F.when(viewed, F.struct("event_timestamp", "url")))
    last = F.min(F.when(viewed, F.struct((-F.col("event_timestamp")).alias("t"), "url")))
    return rows.where(F.col("ga_session_id").isNotNull()).groupBy("user_pseudo_id", "ga_session_id").agg(
        F.min("event_timestamp").alias("first_us"),
        F.max("event_timestamp").alias("last_us"),
        F.count("url").alias("pageviews"),
        F.countDistinct(F.when(viewed, F.col("article_id"))).alias("stories"),
        first.getField("url").alias("landing_url"),
        last.getField("url").alias("exit_url"),
        F.bool_or("logged_in").alias("logged_in"),
        F.count_if("purchase").alias("purchases"),
    )


def reader_profiles(events: DataFrame) -> DataFrame:
    """One row per browser: activity span, sessions, login, purchases, production
    page views, stories and the section whose stories it viewed most.

    Rows are counted per day, session, story and section of each browser in one
    aggregation with a grouping set for each; a second one puts a browser's
    counts together.  So the rows of a heavy browser are reduced before they
    meet in one task.
    """
    rows = events.where(F.col("user_pseudo_id").isNotNull()).select(
        "user_pseudo_id",
        "event_day",
        param_int("ga_session_id").alias("session"),
        param_int("article_id").alias("story"),
        param_int("dti_id").isNotNull().alias("logged_in"),
        (F.col("event_name") == PURCHASE).alias("purchase"),
        _is_production_view(param_string("full_url")).alias("viewed"),
        clean_section(param_string("page_section")).alias("page_section"),
        param_string("page_level").alias("page_level"),
    )
    rows = rows.withColumns({
        "story": F.when(F.col("viewed"), F.col("story")),
        "section": F.when(F.col("viewed") & (F.col("page_level") == "story"), F.col("page_section")),
    })
    parts = ["event_day", "session", "story", "section"]
    counted = rows.groupingSets([["user_pseudo_id", p] for p in parts], "user_pseudo_id", *parts).agg(
        *[F.grouping(p).alias(f"without_{p}") for p in parts],
        F.count(F.lit(1)).alias("n"),
        F.bool_or("logged_in").alias("logged_in"),
        F.count_if("purchase").alias("purchases"),
        F.count_if("viewed").alias("views"),
    )
    by_day = F.col("without_event_day") == 0
    favourite = F.min(F.when(F.col("section").isNotNull(), F.struct((-F.col("n")).alias("fewest"), "section")))
    return counted.groupBy("user_pseudo_id").agg(
        F.min("event_day").alias("first_day"),
        F.max("event_day").alias("last_day"),
        F.count("event_day").alias("active_days"),
        F.count("session").alias("sessions"),
        F.bool_or("logged_in").alias("logged_in"),
        F.sum(F.when(by_day, F.col("purchases"))).alias("purchases"),
        F.sum(F.when(by_day, F.col("views"))).alias("pageviews"),
        F.count("story").alias("stories"),
        favourite.getField("section").alias("top_section"),
    )


def subscription_funnel(events: DataFrame) -> DataFrame:
    """Per week of a reader's first story: how many went on to a subscribe page
    and then bought.

    Each step is strictly later than the one before.  A reader's step is one row,
    joined to the views or purchases that can follow it; these are reduced to the
    earliest before the next step.
    """
    views = events.where(F.col("user_pseudo_id").isNotNull() & (F.col("event_name") == PAGE_VIEW)).select(
        "user_pseudo_id",
        "event_day",
        F.col("event_timestamp").alias("t"),
        param_string("page_level").alias("page_level"),
        param_int("dti_id").alias("dti_id"),
        is_production_url(param_string("full_url")).alias("production"),
    ).where(F.col("production") & F.col("dti_id").isNull())
    purchases = events.where(F.col("event_name") == PURCHASE).select("user_pseudo_id", F.col("event_timestamp").alias("t"))

    def earliest_after(step: DataFrame, later: DataFrame) -> DataFrame:
        """The first of the later rows of each reader after their step."""
        after = step.select("user_pseudo_id", F.col("t").alias("before"))
        return later.join(after, "user_pseudo_id").where("t > before").groupBy("user_pseudo_id").agg(F.min("t").alias("t"))

    first = views.where("page_level = 'story'").groupBy("user_pseudo_id").agg(F.min(F.struct("t", "event_day")).alias("first"))
    read = first.select("user_pseudo_id", "first.t", F.trunc("first.event_day", "week").alias("cohort_week"))
    offered = earliest_after(read, views.where("page_level = 'subscribe'"))
    bought = earliest_after(offered, purchases)
    steps = (
        read.select("user_pseudo_id", "cohort_week")
        .join(offered.select("user_pseudo_id", F.lit(1).alias("offered")), "user_pseudo_id", "left")
        .join(bought.select("user_pseudo_id", F.lit(1).alias("bought")), "user_pseudo_id", "left")
    )
    counts = steps.groupBy("cohort_week").agg(
        F.count(F.lit(1)).alias("readers"), F.count("offered").alias("offered"), F.count("bought").alias("buyers")
    )
    return counts.withColumn("rate", F.col("buyers") / F.col("readers"))
