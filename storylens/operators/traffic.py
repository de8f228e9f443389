"""Reader and traffic analytics over the event export."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storylens.config import NONPRODUCTION_MARKERS, PAGE_VIEW, PURCHASE, REPORT_TZ
from storylens.functions import (
    clean_section,
    is_production_url,
    local_datetime,
    param_int,
    param_string,
    parse_long_date,
)
from storylens.operators.events import day_window, scan_days
from storylens.operators.stories import count_traffic


def production_views(events: DataFrame, first: dt.date | None = None, last: dt.date | None = None, markers=NONPRODUCTION_MARKERS) -> DataFrame:
    """Page views on production URLs (export days ``[first, last]`` when given)."""
    rows = events.where(F.col("event_name") == PAGE_VIEW)
    if first is not None:
        rows = scan_days(rows, first, last)
    return rows.where(is_production_url(param_string("full_url"), markers))


def daily_story_traffic(events: DataFrame) -> DataFrame:
    """Per export day and story: page views, sessions and readers of production pages."""
    rows = production_views(events).select(
        "event_day",
        param_int("article_id").alias("article_id"),
        "user_pseudo_id",
        param_int("ga_session_id").alias("ga_session_id"),
    )
    return count_traffic(rows, by=("event_day", "article_id"))


def rolling_counts(
    rows: DataFrame, by: str, distinct: dict[str, tuple[str, ...]], first_run: dt.date, last_run: dt.date, days: int
) -> DataFrame:
    """Counts over the ``days`` export days before every run date in ``[first_run, last_run]``.

    Per run date and value of ``by`` having rows: ``pageviews`` and, for each
    name in ``distinct``, the exact number of distinct combinations of its
    columns, none of them NULL.

    Each combination is reduced to the days it occurs on.  An occurrence counts
    from the next run date on, until the window leaves it behind or the same
    combination occurs again.  So it adds one where that begins and takes one
    away where it ends, and the counts are running sums: the work does not grow
    with the length of the window.
    """
    items = [F.struct(F.lit("pageviews").alias("count"), F.lit(None).cast("string").alias("a"), F.lit(None).cast("string").alias("b"))]
    for name, columns in distinct.items():
        a, b = (F.col(c).cast("string") for c in (columns * 2)[:2])
        items.append(F.when(a.isNotNull() & b.isNotNull(), F.struct(F.lit(name).alias("count"), a.alias("a"), b.alias("b"))))
    seen = (
        rows.select(by, "event_day", F.explode(F.array_compact(F.array(*items))).alias("item"))
        .groupBy(by, "event_day", "item.count", "item.a", "item.b")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    again = F.lead("event_day").over(Window.partitionBy(by, "count", "a", "b").orderBy("event_day"))
    is_views = F.col("count") == "pageviews"
    left_behind = F.date_add("event_day", days)
    ends = F.when(is_views, left_behind).otherwise(F.least(left_behind, again))
    amount = F.when(is_views, F.col("n")).otherwise(F.lit(1))
    spans = seen.select(by, "count", "event_day", ends.alias("ends"), amount.alias("amount"))
    changes = spans.select(
        by,
        "count",
        F.explode(F.array(
            F.struct(F.date_add("event_day", 1).alias("run_date"), F.col("amount").alias("change")),
            F.struct(F.date_add("ends", 1).alias("run_date"), (-F.col("amount")).alias("change")),
        )).alias("at"),
    )
    names = ["pageviews", *distinct]
    daily = changes.groupBy(by, "at.run_date").agg(
        *[F.sum(F.when(F.col("count") == name, F.col("at.change")).otherwise(0)).alias(name) for name in names]
    )
    in_order = Window.partitionBy(by).orderBy("run_date")
    until = F.coalesce(F.date_sub(F.lead("run_date").over(in_order), 1), F.col("run_date"))
    levels = daily.select(by, "run_date", until.alias("until"), *[F.sum(name).over(in_order).alias(name) for name in names])
    dates = F.explode(F.sequence("run_date", "until")).alias("run_date")
    return levels.where("pageviews > 0").select(dates, by, *names).where(F.col("run_date").between(F.lit(first_run), F.lit(last_run)))


def story_report_history(events: DataFrame, first_run: dt.date, last_run: dt.date, days: int = 7) -> DataFrame:
    """Trailing ``days``-day story traffic for every run date in ``[first_run, last_run]``."""
    rows = production_views(events, first_run - dt.timedelta(days=days), last_run - dt.timedelta(days=1)).select(
        "event_day",
        param_int("article_id").alias("article_id"),
        "user_pseudo_id",
        param_int("ga_session_id").alias("ga_session_id"),
    )
    distinct = {"sessions": ("user_pseudo_id", "ga_session_id"), "users": ("user_pseudo_id",)}
    return rolling_counts(rows, "article_id", distinct, first_run, last_run, days)


def section_report_history(events: DataFrame, first_run: dt.date, last_run: dt.date, days: int = 30) -> DataFrame:
    """:func:`section_report` for every run date in ``[first_run, last_run]``."""
    views = production_views(events, first_run - dt.timedelta(days=days), last_run - dt.timedelta(days=1))
    rows = views.where(param_string("page_level") == "story").select(
        "event_day",
        clean_section(param_string("page_section")).alias("page_section"),
        "user_pseudo_id",
        param_int("ga_session_id").alias("ga_session_id"),
        param_int("article_id").alias("article_id"),
    )
    distinct = {"sessions": ("user_pseudo_id", "ga_session_id"), "users": ("user_pseudo_id",), "stories": ("article_id",)}
    return rolling_counts(rows, "page_section", distinct, first_run, last_run, days)


def traffic_cube(events: DataFrame, run_date: dt.date, days: int = 30) -> DataFrame:
    """Page views, sessions and readers by section, device and medium, with every subtotal.

    ``by_section``, ``by_device`` and ``by_medium`` tell a subtotal's empty
    column from a missing value.  Views are reduced to one row per reader,
    session and combination before they are multiplied for the subtotals.
    """
    parts = {"page_section": "by_section", "device": "by_device", "medium": "by_medium"}
    rows = production_views(events, *day_window(run_date, days)).select(
        clean_section(param_string("page_section")).alias("page_section"),
        F.col("device.category").alias("device"),
        F.col("traffic_source.medium").alias("medium"),
        "user_pseudo_id",
        param_int("ga_session_id").alias("ga_session_id"),
    )
    counted = rows.groupBy(*parts, "user_pseudo_id", "ga_session_id").agg(F.count(F.lit(1)).alias("n"))
    cube = counted.cube(*parts).agg(
        *[(F.grouping(part) == 0).alias(flag) for part, flag in parts.items()],
        F.sum("n").alias("pageviews"),
        F.countDistinct("user_pseudo_id", "ga_session_id").alias("sessions"),
        F.countDistinct("user_pseudo_id").alias("users"),
    )
    return cube.select(*parts.values(), *parts, "pageviews", "sessions", "users")


def _story_views(events: DataFrame, run_date: dt.date, days: int = 30) -> DataFrame:
    return production_views(events, *day_window(run_date, days)).where(param_string("page_level") == "story")


def section_report(events: DataFrame, run_date: dt.date, days: int = 30) -> DataFrame:
    """Per cleaned section: story page views, sessions, readers and stories."""
    rows = _story_views(events, run_date, days).select(
        clean_section(param_string("page_section")).alias("page_section"),
        "user_pseudo_id",
        param_int("ga_session_id").alias("ga_session_id"),
        param_int("article_id").alias("article_id"),
    )
    return rows.groupBy("page_section").agg(
        F.count(F.lit(1)).alias("pageviews"),
        F.countDistinct("user_pseudo_id", "ga_session_id").alias("sessions"),
        F.countDistinct("user_pseudo_id").alias("users"),
        F.countDistinct("article_id").alias("stories"),
    )


def author_report(events: DataFrame, run_date: dt.date, days: int = 30) -> DataFrame:
    """Per byline exactly as sent: story page views, readers and stories."""
    rows = _story_views(events, run_date, days).select(
        param_string("author").alias("author"), "user_pseudo_id", param_int("article_id").alias("article_id")
    )
    return rows.groupBy("author").agg(
        F.count(F.lit(1)).alias("pageviews"),
        F.countDistinct("user_pseudo_id").alias("users"),
        F.countDistinct("article_id").alias("stories"),
    )


def hourly_traffic(events: DataFrame, tz: str = REPORT_TZ) -> DataFrame:
    """Production page views and readers per local date and clock hour."""
    local = local_datetime("event_timestamp", tz)
    rows = production_views(events).select(
        local.cast("date").alias("local_date"), F.hour(local).alias("hour"), "user_pseudo_id"
    )
    return rows.groupBy("local_date", "hour").agg(
        F.count(F.lit(1)).alias("views"), F.countDistinct("user_pseudo_id").alias("users")
    )


def session_depth(events: DataFrame, run_date: dt.date, days: int = 30) -> DataFrame:
    """How many sessions have each number of production page views."""
    rows = production_views(events, *day_window(run_date, days)).select(
        "user_pseudo_id", param_int("ga_session_id").alias("ga_session_id")
    ).where(F.col("user_pseudo_id").isNotNull() & F.col("ga_session_id").isNotNull())
    per_session = rows.groupBy("user_pseudo_id", "ga_session_id").agg(F.count(F.lit(1)).alias("depth"))
    return per_session.groupBy("depth").agg(F.count(F.lit(1)).alias("sessions"))


def _reader_days(events: DataFrame, page_views_only: bool) -> DataFrame:
    rows = events.where(F.col("user_pseudo_id").isNotNull())
    if page_views_only:
        rows = rows.where(F.col("event_name") == PAGE_VIEW)
    return rows.select("user_pseudo_id", "event_day").distinct()


def new_vs_returning_readers(events: DataFrame) -> DataFrame:
    """Per day: browsers seen for the first time, and browsers seen before."""
    days = _reader_days(events, page_views_only=False)
    first = F.min("event_day").over(Window.partitionBy("user_pseudo_id"))
    flagged = days.withColumn("first_day", first)
    return flagged.groupBy("event_day").agg(
        F.count_if(F.col("event_day") == F.col("first_day")).alias("new_users"),
        F.count_if(F.col("event_day") > F.col("first_day")).alias("returning_users"),
    )


def daily_active_readers(events: DataFrame, days: int = 7) -> DataFrame:
    """Per day: distinct readers that day and over the ``days`` days ending that day."""
    reader_days = _reader_days(events, page_views_only=True)
    daily = reader_days.groupBy("event_day").agg(F.count(F.lit(1)).alias("daily_users"))
    spread = reader_days.select(
        "user_pseudo_id",
        F.explode(F.sequence(F.col("event_day"), F.date_add("event_day", days - 1))).alias("event_day"),
    )
    weekly = spread.groupBy("event_day").agg(F.countDistinct("user_pseudo_id").alias("weekly_users"))
    return daily.join(weekly, "event_day", "left")


def reader_retention_cohorts(events: DataFrame) -> DataFrame:
    """Weekly cohorts by first page view and how many return in later weeks."""
    weeks = _reader_days(events, page_views_only=True).select(
        "user_pseudo_id", F.trunc("event_day", "week").alias("week")
    ).distinct()
    with_cohort = weeks.withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_pseudo_id")))
    counts = with_cohort.groupBy("cohort_week", "week").agg(F.count(F.lit(1)).alias("users"))
    size = Window.partitionBy("cohort_week")
    return counts.select(
        "cohort_week",
        (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset"),
        "users",
        F.sum(F.when(F.col("week") == F.col("cohort_week"), F.col("users"))).over(size).alias("cohort_size"),
    )


def device_traffic(events: DataFrame) -> DataFrame:
    """Per day and device category with any rows: page views, readers and purchases."""
    rows = events.select(
        "event_day",
        F.col("device").getField("category").alias("category"),
        "event_name",
        "user_pseudo_id",
    )
    is_view = F.col("event_name") == PAGE_VIEW
    return rows.groupBy("event_day", "category").agg(
        F.count_if(is_view).alias("page_views"),
        F.countDistinct(F.when(is_view, F.col("user_pseudo_id"))).alias("users"),
        F.count_if(F.col("event_name") == PURCHASE).alias("purchases"),
    )


def story_lifetime_curve(events: DataFrame) -> DataFrame:
    """Production story views by the story's age in days when viewed."""
    rows = production_views(events).where(param_string("page_level") == "story").select(
        "event_day",
        param_int("article_id").alias("article_id"),
        parse_long_date(param_string("publish_date")).alias("pub"),
    ).where(F.col("article_id").isNotNull() & F.col("pub").isNotNull())
    return rows.groupBy(F.datediff("event_day", "pub").alias("age_days")).agg(
        F.count(F.lit(1)).alias("views"), F.countDistinct("article_id").alias("stories")
    )


def performance_by(report: DataFrame, col: str) -> DataFrame:
    """Stories, summed page views and their mean per value of ``col`` of a report."""
    rows = report.where(F.col("article_id").isNotNull())
    agg = rows.groupBy(col).agg(
        F.count(F.lit(1)).alias("stories"),
        F.coalesce(F.sum("pageviews"), F.lit(0)).cast("bigint").alias("pageviews"),
    )
    return agg.withColumn("avg_pageviews", F.col("pageviews") / F.col("stories"))


def traffic_source_purchases(events: DataFrame) -> DataFrame:
    """Per acquisition source and medium with any rows: page views, readers,
    purchases and buyers over the whole export."""
    rows = events.select(
        F.col("traffic_source").getField("source").alias("source"),
        F.col("traffic_source").getField("medium").alias("medium"),
        "event_name",
        "user_pseudo_id",
    )
    is_view, is_buy = F.col("event_name") == PAGE_VIEW, F.col("event_name") == PURCHASE
    return rows.groupBy("source", "medium").agg(
        F.count_if(is_view).alias("page_views"),
        F.countDistinct(F.when(is_view, F.col("user_pseudo_id"))).alias("readers"),
        F.count_if(is_buy).alias("purchases"),
        F.countDistinct(F.when(is_buy, F.col("user_pseudo_id"))).alias("buyers"),
    )


def story_next_article(events: DataFrame, run_date: dt.date, days: int = 30, chunk_us: int = 3_600_000_000) -> DataFrame:
    """Transitions between consecutive different stories within sessions.

    A session's views are ordered by time, then story id.  To keep a very
    long session (a shared screen) from landing in one task, each session is
    cut into chunks of ``chunk_us`` of event time: consecutive pairs are
    taken inside each chunk, and each chunk's last view is paired with the
    first view of the session's next chunk (a window over the few chunks of
    a session).  Both steps use the same order, so the pairs are exact.
    """
    rows = production_views(events, *day_window(run_date, days)).select(
        "user_pseudo_id",
        param_int("ga_session_id").alias("ga_session_id"),
        "event_timestamp",
        param_int("article_id").alias("article_id"),
    ).where(
        F.col("user_pseudo_id").isNotNull() & F.col("ga_session_id").isNotNull() & F.col("article_id").isNotNull()
    ).withColumn("chunk", F.floor(F.col("event_timestamp") / F.lit(chunk_us)))
    session = ["user_pseudo_id", "ga_session_id"]
    within = Window.partitionBy(*session, "chunk").orderBy("event_timestamp", "article_id")
    inner = rows.select(
        *session,
        F.col("article_id").alias("from_article"),
        F.lead("article_id").over(within).alias("to_article"),
    )
    order = F.struct("event_timestamp", "article_id")
    ends = rows.groupBy(*session, "chunk").agg(
        F.min_by("article_id", order).alias("first_article"),
        F.max_by("article_id", order).alias("last_article"),
    )
    next_chunk = Window.partitionBy(*session).orderBy("chunk")
    across = ends.select(
        *session,
        F.col("last_article").alias("from_article"),
        F.lead("first_article").over(next_chunk).alias("to_article"),
    )
    pairs = inner.unionByName(across).where(
        F.col("to_article").isNotNull() & (F.col("to_article") != F.col("from_article"))
    )
    return pairs.groupBy("from_article", "to_article").agg(
        F.count(F.lit(1)).alias("transitions"),
        F.countDistinct(*session).alias("sessions"),
    )


def top_stories_per_section(report: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most-viewed stories of each section of a story report."""
    rows = report.where(F.col("article_id").isNotNull() & F.col("pageviews").isNotNull())
    w = Window.partitionBy("page_section").orderBy(F.desc("pageviews"), F.asc("article_id"))
    ranked = rows.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("page_section", "rank", "article_id", "page_name", "pageviews")
