"""Scans and row filters over the event export (the first stage of every job).

Filters on the top-level columns (``event_day``, ``event_name``) come first
so that Spark prunes partitions and pushes them into the Parquet scan; the
parameter bag is only unpacked for the rows that survive.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storylens.config import NONPRODUCTION_MARKERS, PAGE_VIEW, PURCHASE
from storylens.functions import (
    has_plain_date,
    is_production_url,
    param_int,
    param_string,
    session_key,
)

# Keys read from the integer slot; every other key is read as a string.
INT_KEYS = ("ga_session_id", "article_id", "dti_id")
STRING_KEYS = (
    "page_name",
    "time_published",
    "author",
    "publish_date",
    "page_section",
    "subsection",
    "page_level",
    "content_source",
    "full_url",
    "all_sections",
)


def day_window(run_date: dt.date, days: int) -> tuple[dt.date, dt.date]:
    """First and last day of the ``days`` days before ``run_date``: ``[D-days, D-1]``."""
    return run_date - dt.timedelta(days=days), run_date - dt.timedelta(days=1)


def year_to_date_window(run_date: dt.date) -> tuple[dt.date, dt.date]:
    """From 1 January of yesterday's year through yesterday."""
    yesterday = run_date - dt.timedelta(days=1)
    return dt.date(yesterday.year, 1, 1), yesterday


def scan_days(events: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Rows whose export day lies in ``[first, last]`` (both ends included)."""
    return events.where(F.col("event_day").between(F.lit(first), F.lit(last)))


def scan_event_window(events: DataFrame, run_date: dt.date, days: int) -> DataFrame:
    """Rows of the ``days`` export days before ``run_date``; the run day is excluded."""
    return scan_days(events, *day_window(run_date, days))


def scan_event_day(events: DataFrame, day: dt.date) -> DataFrame:
    """Rows of one export day."""
    return events.where(F.col("event_day") == F.lit(day))


def filter_event_name(events: DataFrame, name: str) -> DataFrame:
    return events.where(F.col("event_name") == F.lit(name))


def flat_columns(keys: tuple[str, ...] | None = None, strict: bool = False) -> list[Column]:
    """Typed columns for parameter keys (integer slot for ids, string otherwise)."""
    wanted = keys if keys is not None else INT_KEYS + STRING_KEYS
    cols = []
    for key in wanted:
        getter = param_int if key in INT_KEYS else param_string
        cols.append(getter(key, strict=strict).alias(key))
    return cols


def flatten_events(events: DataFrame, keys: tuple[str, ...] | None = None, strict: bool = False) -> DataFrame:
    """One row per event with the parameter bag projected to typed columns.

    Keeps ``event_day``, ``event_timestamp``, ``event_name`` and
    ``user_pseudo_id`` as stored; values are raw and uncleaned.
    """
    return events.select(
        "event_day",
        "event_timestamp",
        "event_name",
        "user_pseudo_id",
        *flat_columns(keys, strict),
    )


def production_only(df: DataFrame, url_col: str = "full_url", markers=NONPRODUCTION_MARKERS) -> DataFrame:
    """Drops URL-less rows and staging, preview and local hosts."""
    return df.where(is_production_url(url_col, markers))


def exclude_timestamped_dates(df: DataFrame, col: str = "publish_date") -> DataFrame:
    """Drops rows whose publish date is NULL or contains a ``:``."""
    return df.where(has_plain_date(col))


def filter_story_pages(df: DataFrame) -> DataFrame:
    """Story pages whose raw subsection is present and not ``comments``."""
    return df.where((F.col("page_level") == "story") & (F.col("subsection") != "comments"))


def filter_nonsubscriber_views(df: DataFrame) -> DataFrame:
    """Views without a logged-in subscriber id, decided per event."""
    return df.where(F.col("dti_id").isNull())


def filter_article_views(df: DataFrame) -> DataFrame:
    return df.where(F.col("article_id").isNotNull())


def purchase_events(events: DataFrame, day: dt.date | None = None) -> DataFrame:
    """One row per purchase (repeats kept): day, subscriber id, session key, browser, time.

    ``day`` restricts to one export day; ``None`` lists every day.
    """
    rows = filter_event_name(events, PURCHASE)
    if day is not None:
        rows = scan_event_day(rows, day)
    return rows.select(
        F.try_to_date("event_date", "yyyyMMdd").alias("purchase_date"),
        param_int("dti_id").alias("sub_id"),
        session_key("user_pseudo_id", param_int("ga_session_id")).alias("session_id"),
        "user_pseudo_id",
        F.col("event_timestamp").alias("purchase_timestamp"),
    )


def candidate_views(events: DataFrame, run_date: dt.date, days: int = 30) -> DataFrame:
    """Non-subscriber article views of known browsers in ``[D-days, D-1]``.

    Columns: user, time, article id as decimal text, raw section and level.
    """
    rows = filter_event_name(scan_event_window(events, run_date, days), PAGE_VIEW).where(
        F.col("user_pseudo_id").isNotNull()
    )
    flat = rows.select(
        "user_pseudo_id",
        "event_timestamp",
        param_int("dti_id").alias("dti_id"),
        param_int("article_id").alias("article_id"),
        param_string("page_section").alias("section"),
        param_string("page_level").alias("page_level"),
    )
    return filter_article_views(filter_nonsubscriber_views(flat)).select(
        "user_pseudo_id",
        "event_timestamp",
        F.col("article_id").cast("string").alias("article_id"),
        "section",
        "page_level",
    )
