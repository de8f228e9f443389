"""Story performance reports over trailing windows of export days.

A report has one row per story: the story's most-viewed *metadata variant*
(URL, byline, dates, sections... as one whole tuple, not a per-column mode)
together with its traffic (page views, sessions, readers) over the window.

The two halves count different populations on purpose: traffic counts
every production page view carrying the article id (comment pages and
non-story pages too), while variants only come from story pages.

Plan shape of :func:`story_report`: one scan of the window feeds one
aggregation with two grouping sets (story and variant; story, reader and
session), partially aggregated before its shuffle; one more aggregation per
story (spread by reader for the distinct count, so a hot story does not
land in one task) takes the traffic counts and the top variant.  The
separate building blocks (:func:`story_variants`, :func:`dominant_variant`,
:func:`count_traffic`) serve the variant and traffic queries.
:func:`story_reports` gives several reports from one such plan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storylens.config import NONPRODUCTION_MARKERS, PAGE_VIEW
from storylens.functions import (
    canonical_url,
    clean_section,
    clean_subsection,
    has_plain_date,
    param_int,
    param_string,
    publish_hour,
    publish_weekday,
)
from storylens.operators.events import (
    day_window,
    exclude_timestamped_dates,
    filter_event_name,
    filter_story_pages,
    production_only,
    scan_days,
    year_to_date_window,
)

# Columns of a cleaned metadata variant, in report order (derived columns excluded).
VARIANT_KEYS = (
    "article_id",
    "full_url",
    "author",
    "publish_date",
    "time_published",
    "page_section",
    "all_sections",
    "subsection",
    "page_level",
    "content_source",
    "page_name",
)

# Tie-break among equally viewed variants: smallest value first, NULLs last,
# column by column in report order.
TIE_BREAK = (
    "full_url",
    "author",
    "publish_date",
    "publish_dow",
    "time_published",
    "page_section",
    "all_sections",
    "subsection",
    "page_level",
    "content_source",
    "time_published_24hr",
    "page_name",
)

REPORT_COLUMNS = (
    "article_id",
    "full_url",
    "author",
    "publish_date",
    "publish_dow",
    "time_published",
    "page_section",
    "all_sections",
    "subsection",
    "page_level",
    "content_source",
    "pageviews",
    "sessions",
    "users",
    "time_published_24hr",
    "page_name",
)

VARIANT_COLUMNS = (
    "article_id",
    "full_url",
    "author",
    "publish_date",
    "publish_dow",
    "time_published",
    "page_section",
    "all_sections",
    "subsection",
    "page_level",
    "content_source",
    "time_published_24hr",
    "page_name",
    "views",
)

UrlRule = Callable[[Column], Column]


def page_views(events: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    return filter_event_name(scan_days(events, first, last), PAGE_VIEW)


def variant_rows(
    events: DataFrame,
    first: dt.date,
    last: dt.date,
    url_rule: UrlRule = canonical_url,
    markers=NONPRODUCTION_MARKERS,
) -> DataFrame:
    """Cleaned metadata of each production story view in ``[first, last]``."""
    return variant_rows_with_day(events, first, last, url_rule, markers).drop("event_day")


def variant_rows_with_day(
    events: DataFrame,
    first: dt.date,
    last: dt.date,
    url_rule: UrlRule = canonical_url,
    markers=NONPRODUCTION_MARKERS,
) -> DataFrame:
    """:func:`variant_rows` keeping each view's ``event_day``."""
    flat = page_views(events, first, last).select(
        "event_day",
        param_int("article_id").alias("article_id"),
        *[
            param_string(k).alias(k)
            for k in (
                "full_url",
                "author",
                "publish_date",
                "time_published",
                "page_section",
                "all_sections",
                "subsection",
                "page_level",
                "content_source",
                "page_name",
            )
        ],
    )
    kept = filter_story_pages(exclude_timestamped_dates(production_only(flat, markers=markers)))
    return kept.select(
        "event_day",
        "article_id",
        url_rule(F.col("full_url")).alias("full_url"),
        "author",
        "publish_date",
        "time_published",
        clean_section("page_section").alias("page_section"),
        "all_sections",
        clean_subsection("subsection").alias("subsection"),
        "page_level",
        "content_source",
        "page_name",
    )


def with_derived_metadata(df: DataFrame) -> DataFrame:
    """Adds ``publish_dow`` and ``time_published_24hr``; both depend only on
    grouped keys, so they are computed after aggregation, once per variant."""
    return df.withColumn("publish_dow", publish_weekday("publish_date")).withColumn(
        "time_published_24hr", publish_hour("time_published")
    )


def metadata_variants(rows: DataFrame) -> DataFrame:
    """Views per story and cleaned variant (map-side partial aggregation)."""
    counted = rows.groupBy(*VARIANT_KEYS).agg(F.count(F.lit(1)).alias("views"))
    return with_derived_metadata(counted).select(*VARIANT_COLUMNS)


def story_variants(
    events: DataFrame,
    first: dt.date,
    last: dt.date,
    url_rule: UrlRule = canonical_url,
) -> DataFrame:
    """Distinct cleaned metadata variants of each story over ``[first, last]``."""
    return metadata_variants(variant_rows(events, first, last, url_rule))


def story_metadata(
    events: DataFrame,
    first: dt.date,
    last: dt.date,
    only_articles: DataFrame | None = None,
    url_rule: UrlRule = canonical_url,
    markers: Iterable[str] = NONPRODUCTION_MARKERS,
) -> DataFrame:
    """The report's metadata columns (top variant per story) without traffic,
    optionally only for the stories in ``only_articles`` (column ``article_id``,
    long).  Views of other stories go before anything is counted."""
    rows = variant_rows(events, first, last, url_rule, markers)
    if only_articles is not None:
        rows = rows.join(only_articles.select("article_id").distinct(), "article_id", "left_semi")
    return dominant_variant(metadata_variants(rows)).drop("views")


def story_metadata_ytd(events: DataFrame, run_date: dt.date, **kw) -> DataFrame:
    """Year-to-date metadata, as the year-to-date report gives it."""
    return story_metadata(events, *year_to_date_window(run_date), **kw)


def dominant_variant(variants: DataFrame) -> DataFrame:
    """The most-viewed variant of each story, ties to the smallest values."""
    order = [F.desc("views")] + [F.asc_nulls_last(c) for c in TIE_BREAK]
    w = Window.partitionBy("article_id").orderBy(*order)
    return variants.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank")


def traffic_rows(
    events: DataFrame,
    first: dt.date,
    last: dt.date,
    require_publish_date: bool = True,
    markers=NONPRODUCTION_MARKERS,
) -> DataFrame:
    """Production page views counted as story traffic."""
    return traffic_rows_with_day(events, first, last, require_publish_date, markers).drop("event_day")


def traffic_rows_with_day(
    events: DataFrame,
    first: dt.date,
    last: dt.date,
    require_publish_date: bool = True,
    markers=NONPRODUCTION_MARKERS,
) -> DataFrame:
    """:func:`traffic_rows` keeping each view's ``event_day``."""
    flat = page_views(events, first, last).select(
        "event_day",
        "user_pseudo_id",
        param_int("article_id").alias("article_id"),
        param_int("ga_session_id").alias("ga_session_id"),
        param_string("full_url").alias("full_url"),
        param_string("publish_date").alias("publish_date"),
    )
    kept = production_only(flat, markers=markers)
    if require_publish_date:
        kept = exclude_timestamped_dates(kept)
    return kept.select("event_day", "article_id", "user_pseudo_id", "ga_session_id")


def count_traffic(rows: DataFrame, by: list[str] | tuple[str, ...] = ("article_id",)) -> DataFrame:
    """Page views, sessions (user and session id both present) and readers.

    Exact distinct counts: Spark expands the rows per distinct group and
    pre-aggregates them on the full distinct key before the shuffle, so a
    hot story is spread over many tasks.
    """
    return rows.groupBy(*by).agg(
        F.count(F.lit(1)).alias("pageviews"),
        F.countDistinct("user_pseudo_id", "ga_session_id").alias("sessions"),
        F.countDistinct("user_pseudo_id").alias("users"),
    )


def order_by_pageviews(report: DataFrame) -> DataFrame:
    """Most viewed first, NULL counts last; ``article_id`` breaks ties."""
    return report.orderBy(F.desc_nulls_last("pageviews"), F.asc_nulls_last("article_id"))


def _report_groups(
    events: DataFrame,
    first: dt.date,
    last: dt.date,
    url_rule: UrlRule,
    by_day: bool = False,
    markers: Iterable[str] = NONPRODUCTION_MARKERS,
) -> DataFrame:
    """Both halves of a report from one scan: one aggregation with two
    grouping sets, (story, cleaned variant) and (story, reader, session).

    Variant groups count story-page views (``views``); reader groups count
    all production views (``n_all``) and those with a plain publish date
    (``n_plain``).  ``grouping(user_pseudo_id) = 1`` marks variant groups.
    Spark expands each row once per set before the partial aggregation, so
    the export is read and shuffled once for both halves.
    """
    day = ["event_day"] if by_day else []
    flat = page_views(events, first, last).select(
        *day,
        "user_pseudo_id",
        param_int("article_id").alias("article_id"),
        param_int("ga_session_id").alias("ga_session_id"),
        *[
            param_string(k).alias(k)
            for k in (
                "full_url",
                "author",
                "publish_date",
                "time_published",
                "page_section",
                "all_sections",
                "subsection",
                "page_level",
                "content_source",
                "page_name",
            )
        ],
    )
    rows = production_only(flat, markers=markers).select(
        *day,
        "user_pseudo_id",
        "article_id",
        "ga_session_id",
        url_rule(F.col("full_url")).alias("full_url"),
        "author",
        "publish_date",
        "time_published",
        clean_section("page_section").alias("page_section"),
        "all_sections",
        clean_subsection("subsection").alias("subsection"),
        "page_level",
        "content_source",
        "page_name",
        has_plain_date("publish_date").alias("plain_date"),
        F.coalesce(
            has_plain_date("publish_date")
            & (F.col("page_level") == "story")
            & (F.col("subsection") != "comments"),
            F.lit(False),
        ).alias("variant_view"),
    )
    variant_set = day + list(VARIANT_KEYS)
    reader_set = day + ["article_id", "user_pseudo_id", "ga_session_id"]
    columns = variant_set + ["user_pseudo_id", "ga_session_id"]
    return rows.groupingSets([variant_set, reader_set], *columns).agg(
        F.count_if("variant_view").alias("views"),
        F.count(F.lit(1)).alias("n_all"),
        F.count_if("plain_date").alias("n_plain"),
        F.grouping("user_pseudo_id").alias("is_variant"),
    )


# Columns whose order decides ties between equally viewed variants.  The
# weekday and the 24-hour publish hour follow from publish_date and
# time_published, which come before them, so they never decide a tie.
DECIDING = (
    "full_url",
    "author",
    "publish_date",
    "time_published",
    "page_section",
    "all_sections",
    "subsection",
    "page_level",
    "content_source",
    "page_name",
)


def variant_rank(views: str) -> Column:
    """A struct whose minimum is the top variant: most ``views`` first, then each
    deciding column ascending with NULLs last."""
    rank = [(-F.col(views)).alias("neg_views")]
    for c in DECIDING:
        rank += [F.col(c).isNull().alias(f"{c}_missing"), F.col(c).alias(c)]
    return F.struct(*rank)


def story_report(
    events: DataFrame,
    first: dt.date,
    last: dt.date,
    traffic_requires_publish_date: bool = True,
    url_rule: UrlRule = canonical_url,
    ordered: bool = True,
    by_day: bool = False,
    markers: Iterable[str] = NONPRODUCTION_MARKERS,
) -> DataFrame:
    """One row per story seen on a story page in ``[first, last]``.

    One scan feeds one aggregation with two grouping sets; a second
    aggregation per story then takes the traffic counts from the reader
    groups and the top variant from the variant groups, as the minimum of
    (fewest negative views, then each deciding column ascending with NULLs
    last).  So the export is read and shuffled once for the whole report.

    With ``by_day=True`` every export day of the range gets its own one-day
    report, keyed by ``event_day``, still from one scan.
    """
    groups = _report_groups(events, first, last, url_rule, by_day, markers)
    counted = F.col("n_plain" if traffic_requires_publish_date else "n_all")
    report = _report_rows(groups, ["event_day"] if by_day else [], counted)
    return order_by_pageviews(report) if ordered else report


def _report_rows(groups: DataFrame, keys: list[str], counted: Column) -> DataFrame:
    """Report rows per value of ``keys`` and story, from :func:`_report_groups`;
    ``counted`` gives the views of a reader group that are traffic."""
    is_variant = (F.col("is_variant") == 1) & (F.col("views") > 0)
    is_reader = (F.col("is_variant") == 0) & (counted > 0)
    per_story = groups.groupBy(*keys, "article_id").agg(
        F.min(F.when(is_variant, variant_rank("views"))).alias("top"),
        F.sum(F.when(is_reader, counted)).cast("bigint").alias("pageviews"),
        F.count(
            F.when(is_reader & F.col("user_pseudo_id").isNotNull() & F.col("ga_session_id").isNotNull(), F.lit(1))
        ).alias("sessions"),
        F.countDistinct(F.when(is_reader, F.col("user_pseudo_id"))).alias("users"),
    ).where(F.col("top").isNotNull())
    has_traffic = F.col("pageviews").isNotNull()
    flat = per_story.select(
        *keys,
        "article_id",
        *[F.col("top").getField(c).alias(c) for c in DECIDING],
        "pageviews",
        F.when(has_traffic, F.col("sessions")).alias("sessions"),
        F.when(has_traffic, F.col("users")).alias("users"),
    )
    return _report_columns(with_derived_metadata(flat), keys)


def _report_columns(rows: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Report columns in order; the row of views without an article id keeps
    only its headline."""
    known = F.col("article_id").isNotNull()
    return rows.select(
        *(keys or []),
        *[F.col(c) if c in ("article_id", "page_name") else F.when(known, F.col(c)).alias(c) for c in REPORT_COLUMNS],
    )


def story_report_days(events: DataFrame, run_date: dt.date, days: int, **kw) -> DataFrame:
    """Report over the ``days`` days before ``run_date``.

    The 7-day report also counts traffic with missing or timestamped publish
    dates (``traffic_requires_publish_date=False``); the longer ones do not.
    """
    return story_report(events, *day_window(run_date, days), **kw)


def story_report_7d(events: DataFrame, run_date: dt.date, **kw) -> DataFrame:
    kw.setdefault("traffic_requires_publish_date", False)
    return story_report_days(events, run_date, 7, **kw)


def story_report_30d(events: DataFrame, run_date: dt.date, **kw) -> DataFrame:
    return story_report_days(events, run_date, 30, **kw)


def story_report_90d(events: DataFrame, run_date: dt.date, **kw) -> DataFrame:
    return story_report_days(events, run_date, 90, **kw)


def story_report_yesterday(events: DataFrame, run_date: dt.date, **kw) -> DataFrame:
    return story_report_days(events, run_date, 1, **kw)


def story_report_ytd(events: DataFrame, run_date: dt.date, **kw) -> DataFrame:
    return story_report(events, *year_to_date_window(run_date), **kw)


def metadata_variant_counts(variants: DataFrame) -> DataFrame:
    """Per story: number of variants, their views, the top variant's views and
    how many variants share that top."""
    per_level = variants.groupBy("article_id", "views").agg(F.count(F.lit(1)).alias("n"))
    return per_level.groupBy("article_id").agg(
        F.sum("n").alias("variants"),
        F.sum(F.col("views") * F.col("n")).alias("views"),
        F.max("views").alias("top_views"),
        F.max_by("n", "views").alias("tied_top"),
    )


def report_windows(run_date: dt.date) -> dict[str, tuple[dt.date, dt.date, bool]]:
    """Window and traffic rule of each daily report for ``run_date``."""
    return {
        "story_report_7d": (*day_window(run_date, 7), False),
        "story_report_30d": (*day_window(run_date, 30), True),
        "story_report_90d": (*day_window(run_date, 90), True),
        "story_report_yesterday": (*day_window(run_date, 1), True),
        "story_report_ytd": (*year_to_date_window(run_date), True),
    }


def story_reports(
    events: DataFrame, windows: dict[str, tuple[dt.date, dt.date, bool]], markers: Iterable[str] = NONPRODUCTION_MARKERS
) -> DataFrame:
    """Several story reports from one pass over the events, told apart by ``report``.

    ``windows`` is as :func:`report_windows` gives it.  Views are counted per
    day and reader or metadata variant; each count then goes to the reports
    whose window holds its day, and distinct counts are taken there.
    """
    first, last = min(w[0] for w in windows.values()), max(w[1] for w in windows.values())
    groups = _report_groups(events, first, last, canonical_url, by_day=True, markers=markers)
    holding = [F.when(F.col("event_day").between(F.lit(lo), F.lit(hi)), F.lit(name)) for name, (lo, hi, _) in windows.items()]
    keys = ["report", "is_variant", *VARIANT_KEYS, "user_pseudo_id", "ga_session_id"]
    spread = groups.withColumn("report", F.explode(F.array_compact(F.array(*holding))))
    summed = spread.groupBy(*keys).agg(*[F.sum(n).alias(n) for n in ("views", "n_all", "n_plain")])
    plain = [name for name, (_, _, needs_date) in windows.items() if needs_date]
    return _report_rows(summed, ["report"], F.when(F.col("report").isin(plain), F.col("n_plain")).otherwise(F.col("n_all")))
