"""Purchase paths: which articles buyers read before buying.

* :func:`purchase_paths` pairs each purchase with every earlier
  non-subscriber article view of the same browser within the look-back.
* :func:`enrich_paths` attaches story metadata from a story report.
* :func:`story_delta` gives, per story, one day's sessions and distinct
  buyers: the increment of the running totals.

The look-back is an interval join.  Views are never shuffled by browser
alone: a shared device can hold a large share of all rows, so the join key
is (browser, view day) with each purchase copied to the days its window
covers; purchases are few, views many.  Spark broadcasts the purchases by
itself when their size in bytes allows it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storylens.config import DAY_US, INVALID_DATE, LOOKBACK_DAYS, PAGE_VIEW, PURCHASE
from storylens.functions import days_before, is_all_digits, param_int, param_string, parse_long_date
from storylens.operators.events import scan_days

PATH_COLUMNS = ("purchase_date", "days_before_purchase", "article_id", "section", "page_level", "user_id")


def iso_day(day: dt.date) -> str:
    return day.isoformat()


def buyer_purchases(events: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Purchases of known browsers on export days ``[first, last]``, repeats kept."""
    rows = scan_days(events, first, last).where(
        (F.col("event_name") == PURCHASE) & F.col("user_pseudo_id").isNotNull()
    )
    return rows.select(
        F.col("user_pseudo_id").alias("user_id"),
        F.col("event_day").alias("purchase_day"),
        F.col("event_timestamp").alias("t_p"),
        F.date_format(F.try_to_date("event_date", "yyyyMMdd"), "yyyy-MM-dd").alias("purchase_date"),
    )


def path_views(events: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Non-subscriber article views of known browsers on export days ``[first, last]``."""
    rows = scan_days(events, first, last).where(
        (F.col("event_name") == PAGE_VIEW) & F.col("user_pseudo_id").isNotNull()
    )
    flat = rows.select(
        F.col("user_pseudo_id").alias("user_id"),
        F.col("event_day").alias("view_day"),
        F.col("event_timestamp").alias("t_v"),
        param_int("dti_id").alias("dti_id"),
        param_int("article_id").alias("article_id"),
        param_string("page_section").alias("section"),
        param_string("page_level").alias("page_level"),
    )
    return flat.where(F.col("dti_id").isNull() & F.col("article_id").isNotNull()).select(
        "user_id", "view_day", "t_v", F.col("article_id").cast("string").alias("article_id"), "section", "page_level"
    )


def lookback_pairs(
    purchases: DataFrame,
    views: DataFrame,
    lookback_days: int = LOOKBACK_DAYS,
    keep_day: bool = False,
) -> DataFrame:
    """Every (purchase, view) of one browser with ``t_p - L days <= t_v < t_p``
    and a view day within the ``L`` export days ending on the purchase day.

    Each purchase is copied to the ``L`` view days it can reach and joined
    on (browser, view day), which splits a heavy browser's views over days;
    adaptive execution splits what is still skewed.  ``keep_day`` adds the
    purchase's export day as ``purchase_day``.
    """
    span = lookback_days * DAY_US
    copies = purchases.withColumn(
        "view_day",
        F.explode(F.sequence(F.date_sub("purchase_day", lookback_days - 1), F.col("purchase_day"))),
    )
    cond = (
        (views["user_id"] == copies["user_id"])
        & (views["view_day"] == copies["view_day"])
        & (views["t_v"] >= copies["t_p"] - F.lit(span))
        & (views["t_v"] < copies["t_p"])
    )
    return views.join(copies, cond, "inner").select(
        copies["purchase_date"],
        days_before(views["t_v"], copies["t_p"]).alias("days_before_purchase"),
        views["article_id"],
        views["section"],
        views["page_level"],
        copies["user_id"],
        *([copies["purchase_day"]] if keep_day else []),
    )


def purchase_paths_for_days(
    events: DataFrame,
    first_purchase_day: dt.date,
    last_purchase_day: dt.date,
    lookback_days: int = LOOKBACK_DAYS,
    only_days: DataFrame | None = None,
    keep_day: bool = False,
) -> DataFrame:
    """Purchase paths of every purchase day in ``[first, last]`` in one job.

    For purchase day ``p`` views come from export days ``[p-L+1, p]``, as a
    daily load for run date ``p+1`` reads them.  ``only_days`` (column
    ``day``, at most one row per day of the range) restricts the purchase days.
    """
    purchases = buyer_purchases(events, first_purchase_day, last_purchase_day)
    if only_days is not None:
        # One row per day of a bounded range: safe to broadcast.
        keep = F.broadcast(only_days.select(F.col("day").alias("purchase_day")).distinct())
        purchases = purchases.join(keep, "purchase_day", "left_semi")
    views = path_views(
        events, first_purchase_day - dt.timedelta(days=lookback_days - 1), last_purchase_day
    )
    return lookback_pairs(purchases, views, lookback_days, keep_day)


def late_paths(events: DataFrame, loaded: DataFrame, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Path rows that daily loads missed because the view arrived after its purchase day.

    ``loaded`` has the stored paths; only their purchase days count.  A late
    view's export day says nothing about when it happened, so views are joined by
    browser and the day of their own timestamp (UTC), with each purchase copied to
    the days that it can reach.  ``arrival_day`` is the view's export day.
    """
    first, last = events.agg(F.min("event_day"), F.max("event_day")).first()
    days = loaded.select("purchase_date").distinct()
    bought = buyer_purchases(events, first, last).withColumn("loaded_day", F.date_format("purchase_day", "yyyy-MM-dd"))
    bought = bought.join(days, bought["loaded_day"] == days["purchase_date"], "left_semi")
    day = F.floor(F.col("t_p") / DAY_US)
    copies = bought.withColumn("on_day", F.explode(F.sequence(day - lookback_days, day)))
    views = path_views(events, first, last).withColumn("on_day", F.floor(F.col("t_v") / DAY_US))
    pairs = views.join(copies, ["user_id", "on_day"]).where(
        (F.col("view_day") > F.col("purchase_day")) & (F.col("t_v") < F.col("t_p")) & (F.col("t_v") >= F.col("t_p") - lookback_days * DAY_US)
    )
    offset = days_before(F.col("t_v"), F.col("t_p")).alias("days_before_purchase")
    return pairs.select(F.col("view_day").alias("arrival_day"), "purchase_date", offset, "article_id", "section", "page_level", "user_id")


def purchase_paths(
    events: DataFrame,
    run_date: dt.date,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Yesterday's purchases, each paired with the buyer's earlier article views."""
    yesterday = run_date - dt.timedelta(days=1)
    return purchase_paths_for_days(events, yesterday, yesterday, lookback_days)


def paths_of_day(paths: DataFrame, day: dt.date) -> DataFrame:
    """Stored purchase paths of one purchase day (``yyyy-MM-dd`` text)."""
    return paths.where(F.col("purchase_date") == F.lit(iso_day(day)))


def story_ids_of(paths: DataFrame) -> DataFrame:
    """Numeric story ids (``article_id`` long) that the paths' id texts name."""
    return paths.select(F.col("article_id").try_cast("long").alias("article_id")).where(
        F.col("article_id").isNotNull()
    )


def story_lookup(stories: DataFrame) -> DataFrame:
    """Story metadata keyed by the article id as decimal text."""
    return stories.where(F.col("article_id").isNotNull()).select(
        F.col("article_id").cast("string").alias("article_id"),
        "author",
        "subsection",
        "page_name",
        "publish_date",
    )


def enrich_paths(paths: DataFrame, stories: DataFrame) -> DataFrame:
    """Distinct paths with byline, subsection, headline and publication day.

    Paths whose story is unknown, has no headline, or whose publish date is
    missing, timestamped or ``invalid date`` drop out.
    """
    s = story_lookup(stories).where(
        F.col("page_name").isNotNull()
        & F.col("publish_date").isNotNull()
        & ~F.col("publish_date").contains(":")
        & (F.col("publish_date") != INVALID_DATE)
    ).select("article_id", "author", "subsection", "page_name", "publish_date")
    joined = paths.join(s, "article_id", "inner")
    return joined.select(
        F.to_date("purchase_date", "yyyy-MM-dd").alias("purchase_date"),
        "days_before_purchase",
        "article_id",
        "section",
        "page_level",
        "author",
        "subsection",
        "page_name",
        "user_id",
        parse_long_date("publish_date").alias("pub_date"),
    ).distinct()


def story_delta(stories: DataFrame, paths: DataFrame) -> DataFrame:
    """One day's sessions (from the story report) and distinct buyers per story.

    Only paths with all-digit article ids count.  A full outer join keeps
    stories without buyers and bought stories without report rows; buyers
    are counted before the join, so each side holds one row per id.
    """
    s = stories.select(
        F.col("article_id").cast("string").alias("s_id"),
        "page_name",
        "author",
        "publish_date",
        "page_section",
        "subsection",
        F.col("sessions").alias("s_sessions"),
    )
    p = (
        paths.where(is_all_digits("article_id"))
        .groupBy(F.col("article_id").alias("p_id"))
        .agg(F.countDistinct("user_id").alias("p_paths"))
    )
    joined = s.join(p, s["s_id"] == p["p_id"], "full")
    return joined.select(
        F.coalesce("s_id", "p_id").alias("article_id"),
        "page_name",
        "author",
        parse_long_date("publish_date").alias("pub_date"),
        "page_section",
        "subsection",
        F.coalesce("s_sessions", F.lit(0)).cast("bigint").alias("sessions"),
        F.coalesce("p_paths", F.lit(0)).cast("bigint").alias("paths"),
    )


TOTAL_COLUMNS = ("article_id", "page_name", "author", "pub_date", "page_section", "subsection", "sessions", "paths")


def merge_running_totals(previous: DataFrame, delta: DataFrame, as_of: dt.date) -> DataFrame:
    """Adds a delta to the previous snapshot, giving the snapshot ``as_of``.

    Matched rows (equal non-NULL ids) add the counters, NULL as 0, and keep
    the previous metadata even when it is NULL; unmatched previous rows stay
    as they are; new ids and the NULL-id delta row are inserted.  Two delta
    rows with one non-NULL id raise an error.
    """
    checked = delta.withColumn(
        "_n", F.count(F.lit(1)).over(Window.partitionBy("article_id"))
    ).select(
        *[F.col(c).alias(f"d_{c}") for c in TOTAL_COLUMNS],
        F.when(
            F.col("article_id").isNotNull() & (F.col("_n") > 1),
            F.raise_error(F.concat(F.lit("story delta repeats article_id "), F.col("article_id"))),
        ).alias("_dup"),
        F.lit(True).alias("_in_delta"),
    )
    prev = previous.select(*[F.col(c).alias(f"p_{c}") for c in TOTAL_COLUMNS], F.lit(True).alias("_in_prev"))
    j = prev.join(checked, prev["p_article_id"] == checked["d_article_id"], "full")
    in_prev = F.col("_in_prev").isNotNull()
    in_delta = F.col("_in_delta").isNotNull()
    out = []
    for c in TOTAL_COLUMNS:
        if c in ("sessions", "paths"):
            summed = F.coalesce(F.col(f"p_{c}"), F.lit(0)) + F.coalesce(F.col(f"d_{c}"), F.lit(0))
            val = F.when(in_prev & in_delta, summed).when(in_prev, F.col(f"p_{c}")).otherwise(F.col(f"d_{c}"))
        else:
            val = F.when(in_prev, F.col(f"p_{c}")).otherwise(F.col(f"d_{c}"))
        out.append(val.alias(c))
    # Referencing the check keeps it from being pruned away.
    return j.where(F.col("_dup").isNull()).select(*out, F.lit(as_of).alias("as_of_date"))


def latest_snapshot_before(totals: DataFrame, day: dt.date) -> DataFrame:
    """Rows of the newest snapshot with ``as_of_date`` before ``day`` (empty if none)."""
    older = totals.where(F.col("as_of_date") < F.lit(day))
    newest = older.agg(F.max("as_of_date").alias("_m"))
    return older.join(F.broadcast(newest), older["as_of_date"] == newest["_m"], "left_semi")


def snapshot_as_of(totals: DataFrame, day: dt.date) -> DataFrame:
    """Rows of the newest snapshot with ``as_of_date`` on or before ``day``."""
    return latest_snapshot_before(totals, day + dt.timedelta(days=1))
