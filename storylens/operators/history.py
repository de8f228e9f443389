"""Batched forms of the daily jobs, for backfills and replays.

Loading N missing days one by one would scan the event export N times;
these functions key every intermediate result by day instead, so a whole
range is one Spark job whose cost grows with the data, not with N scans.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storylens.config import INVALID_DATE, LOOKBACK_DAYS, NONPRODUCTION_MARKERS
from storylens.functions import is_all_digits, parse_long_date
from storylens.operators import stories
from storylens.operators.attribution import TOTAL_COLUMNS, purchase_paths_for_days
from storylens.schemas import RUNNING_TOTALS


def ytd_metadata_for(events: DataFrame, needs: DataFrame, markers: Iterable[str] = NONPRODUCTION_MARKERS) -> DataFrame:
    """Top year-to-date metadata variant of each needed (run date, story).

    ``needs`` has ``run_date`` and ``article_id`` (decimal text), and so has the
    result.  For run date ``D`` the window is 1 January of ``D-1``'s year through
    ``D-1``, exactly as the year-to-date story report.

    A variant's views since 1 January only grow, so the top variant of a day is
    the best of all (variant, views so far) up to that day: one running minimum
    per story and year answers every run date, however many there are.
    """
    bounds = needs.agg(F.min("run_date"), F.max("run_date")).first()
    last = (bounds[1] or dt.date(1970, 1, 2)) - dt.timedelta(days=1)
    first = dt.date(((bounds[0] or last) - dt.timedelta(days=1)).year, 1, 1)
    wanted = needs.where("run_date is not null and article_id is not null").select("run_date", F.col("article_id").alias("sid")).distinct()
    rows = stories.variant_rows_with_day(events, first, last, markers=markers)
    daily = rows.groupBy("event_day", *stories.VARIANT_KEYS).agg(F.count(F.lit(1)).alias("views"))
    daily = daily.withColumns({"sid": F.col("article_id").cast("string"), "year": F.year("event_day")}).join(wanted.select("sid").distinct(), "sid", "left_semi")
    so_far = F.sum("views").over(Window.partitionBy("year", *stories.VARIANT_KEYS).orderBy("event_day"))
    best = daily.withColumn("so_far", so_far).groupBy("year", "sid", "event_day").agg(F.min(stories.variant_rank("so_far")).alias("top"))
    asked = wanted.withColumn("event_day", F.date_sub("run_date", 1)).withColumn("year", F.year("event_day"))
    up_to_day = Window.partitionBy("year", "sid").orderBy("event_day")
    found = best.unionByName(asked, allowMissingColumns=True).withColumn("top", F.min("top").over(up_to_day))
    return found.where("run_date is not null and top is not null").select("run_date", F.col("sid").alias("article_id"), "top.*")


def enrich_paths_batch(events: DataFrame, paths: DataFrame, markers: Iterable[str] = NONPRODUCTION_MARKERS) -> DataFrame:
    """Enriched paths of many purchase days, each day with the year-to-date
    metadata of its own run date (purchase day + 1)."""
    p = paths.withColumn("run_date", F.date_add(F.to_date("purchase_date", "yyyy-MM-dd"), 1))
    meta = ytd_metadata_for(events, p.select("run_date", "article_id"), markers).where(
        F.col("page_name").isNotNull()
        & F.col("publish_date").isNotNull()
        & ~F.col("publish_date").contains(":")
        & (F.col("publish_date") != INVALID_DATE)
    ).select(
        "run_date",
        "article_id",
        "author",
        "subsection",
        "page_name",
        "publish_date",
    )
    joined = p.join(meta, ["run_date", "article_id"])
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


def daily_story_deltas(events: DataFrame, paths: DataFrame, days: DataFrame) -> DataFrame:
    """The story delta of every purchase day in ``days`` (column ``day``), keyed by day.

    Equal, day by day, to the delta a daily merge computes from the
    one-day story report and that day's paths.  A path belongs to its
    ``purchase_day`` if there is such a column, else to its ``purchase_date``.
    """
    own_day = F.col("purchase_day") if "purchase_day" in paths.columns else F.to_date("purchase_date", "yyyy-MM-dd")
    bounds = days.agg(F.min("day"), F.max("day")).first()
    first, last = bounds
    # Days of the range that are not merged drop out before the shuffle;
    # one row per day of a bounded range is safe to broadcast.
    keep = F.broadcast(days.select(F.col("day").alias("event_day")).distinct())
    events_kept = events.join(keep, "event_day", "left_semi")
    report = stories.story_report(events_kept, first, last, ordered=False, by_day=True)
    known = F.col("article_id").isNotNull()
    s = report.select(
        F.col("event_day").alias("s_day"),
        F.col("article_id").cast("string").alias("s_id"),
        "page_name",
        *[F.when(known, F.col(c)).alias(c) for c in ("author", "publish_date", "page_section", "subsection")],
        F.when(known, F.col("sessions")).alias("s_sessions"),
    )
    p = (
        paths.withColumn("p_day", own_day)
        .join(days.select(F.col("day").alias("p_day")), "p_day", "left_semi")
        .where(is_all_digits("article_id"))
        .groupBy("p_day", F.col("article_id").alias("p_id"))
        .agg(F.countDistinct("user_id").alias("p_paths"))
    )
    j = s.join(p, (s["s_day"] == p["p_day"]) & (s["s_id"] == p["p_id"]), "full")
    return j.select(
        F.coalesce("s_day", "p_day").alias("day"),
        F.coalesce("s_id", "p_id").alias("article_id"),
        "page_name",
        "author",
        parse_long_date("publish_date").alias("pub_date"),
        "page_section",
        "subsection",
        F.coalesce("s_sessions", F.lit(0)).cast("bigint").alias("sessions"),
        F.coalesce("p_paths", F.lit(0)).cast("bigint").alias("paths"),
    )


def replay_totals(previous: DataFrame, deltas: DataFrame, as_of: dt.date) -> DataFrame:
    """Folds day-keyed deltas into a snapshot in one pass.

    Merging day after day adds each day's counters to matched rows and
    inserts a new story with the metadata of the first day it appears; the
    NULL-id delta row of every day is inserted as it is.  That is the same
    as adding the summed counters and taking first-day metadata, which is
    what this computes.
    """
    meta_cols = [c for c in TOTAL_COLUMNS if c not in ("article_id", "sessions", "paths")]
    keyed = deltas.where(F.col("article_id").isNotNull())
    first_meta = F.min_by(F.struct(*meta_cols), "day")
    agg = keyed.groupBy("article_id").agg(
        first_meta.alias("_m"),
        F.sum("sessions").alias("d_sessions"),
        F.sum("paths").alias("d_paths"),
    )
    d = agg.select(
        F.col("article_id").alias("d_article_id"),
        *[F.col("_m").getField(c).alias(f"d_{c}") for c in meta_cols],
        "d_sessions",
        "d_paths",
        F.lit(True).alias("_in_delta"),
    )
    prev = previous.select(*[F.col(c).alias(f"p_{c}") for c in TOTAL_COLUMNS], F.lit(True).alias("_in_prev"))
    j = prev.join(d, prev["p_article_id"] == d["d_article_id"], "full")
    in_prev, in_delta = F.col("_in_prev").isNotNull(), F.col("_in_delta").isNotNull()
    out = []
    for c in TOTAL_COLUMNS:
        if c in ("sessions", "paths"):
            summed = F.coalesce(F.col(f"p_{c}"), F.lit(0)) + F.coalesce(F.col(f"d_{c}"), F.lit(0))
            val = F.when(in_prev & in_delta, summed).when(in_prev, F.col(f"p_{c}")).otherwise(F.col(f"d_{c}"))
        else:
            val = F.when(in_prev, F.col(f"p_{c}")).otherwise(F.col(f"d_{c}"))
        out.append(val.cast("bigint").alias(c) if c in ("sessions", "paths") else val.alias(c))
    merged = j.select(*out)
    orphans = deltas.where(F.col("article_id").isNull()).select(*TOTAL_COLUMNS)
    return merged.unionByName(orphans).withColumn("as_of_date", F.lit(as_of))


def enrichment_coverage(events: DataFrame, paths: DataFrame) -> DataFrame:
    """Per stored purchase day: path rows, and how many the enrichment keeps or
    drops (no story in the year-to-date report, no headline, or a publish date
    that is missing, timestamped or ``invalid date``).  Each day is judged
    against the year-to-date metadata of its own run date."""
    p = paths.withColumn("run_date", F.date_add(F.to_date("purchase_date", "yyyy-MM-dd"), 1)).where(
        F.col("run_date").isNotNull()
    )
    meta = ytd_metadata_for(events, p.select("run_date", "article_id")).select(
        "run_date",
        "article_id",
        F.lit(True).alias("found"),
        F.col("page_name").isNotNull().alias("has_headline"),
        (
            F.col("publish_date").isNotNull()
            & ~F.col("publish_date").contains(":")
            & (F.col("publish_date") != INVALID_DATE)
        ).alias("good_date"),
    )
    j = p.join(meta, ["run_date", "article_id"], "left")
    found = F.coalesce("found", F.lit(False))
    return j.groupBy("purchase_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(found & F.col("has_headline") & F.col("good_date")).alias("enriched_rows"),
        F.count_if(~found).alias("no_story_rows"),
        F.count_if(found & ~F.col("has_headline")).alias("no_headline_rows"),
        F.count_if(found & F.col("has_headline") & ~F.col("good_date")).alias("bad_date_rows"),
    )


def rebuilt_totals(events: DataFrame, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Running totals of the whole export from its events alone.

    The same as loading each day's purchase paths and merging the days that have
    any, oldest first, into empty totals.  Needs a checkpoint folder: what the
    totals need of the paths is written there once.
    """
    first, last = events.agg(F.min("event_day"), F.max("event_day")).first()
    paths = purchase_paths_for_days(events, first, last, lookback_days, keep_day=True)
    buyers = paths.select("purchase_day", "article_id", "user_id").distinct().checkpoint()
    days = buyers.select(F.col("purchase_day").alias("day")).distinct()
    none = events.sparkSession.createDataFrame([], RUNNING_TOTALS).drop("as_of_date")
    as_of = days.agg(F.max("day")).first()[0]
    if as_of is None:
        return events.sparkSession.createDataFrame([], RUNNING_TOTALS)
    return replay_totals(none, daily_story_deltas(events, buyers, days), as_of)
