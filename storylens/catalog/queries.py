"""The named queries, one function of ``(spark, folder, ...)`` each."""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storylens.config import NONPRODUCTION_MARKERS
from storylens.functions import host_only_url, iso_text_to_date
from storylens.operators import (
    anomalies,
    approx,
    attribution,
    audiences,
    audits,
    communities,
    credit_models,
    forecast,
    graph,
    headlines,
    history,
    identities,
    readiness,
    sessions,
    stories,
    subscribing,
    totals,
    traffic,
)
from storylens.operators import events as events_ops
from storylens.operators.events import day_window
from storylens.plans.erasure import erase_readers
from storylens.sources import export_load, tables
from storylens.sources.checkpoints import ensure_checkpoint_dir, shared_folder, stored
from storylens.streaming import paths as stream_paths
from storylens.streaming import sessions as stream_sessions
from storylens.streaming import sources as stream_sources
from storylens.streaming import totals as stream_totals
from storylens.streaming import traffic as stream_traffic


def default_report_date(spark: SparkSession, folder: str) -> dt.date:
    """The day after the newest export day of ``web_events``."""
    return tables.next_day(tables.latest_value(tables.web_events(spark, folder), "event_day"))


def default_path_date(spark: SparkSession, folder: str) -> dt.date:
    """The day after the newest purchase day loaded in ``path_loads``."""
    last = tables.latest_value(tables.path_loads(spark, folder), "purchase_date")
    return tables.next_day(dt.date.fromisoformat(last)) if last else None


def _report_date(spark, folder, run_date):
    return run_date if run_date is not None else default_report_date(spark, folder)


# ---------------------------------------------------------------- story reports


def story_variants(spark: SparkSession, folder: str, run_date: dt.date | None = None, days: int = 30) -> DataFrame:
    """Distinct cleaned metadata variants per story over the ``days`` days before the run date."""
    d = _report_date(spark, folder, run_date)
    return stories.story_variants(tables.web_events(spark, folder), *day_window(d, days))


def story_report_7d(spark: SparkSession, folder: str, run_date: dt.date | None = None) -> DataFrame:
    """7-day story report; its traffic also counts views with odd publish dates."""
    return stories.story_report_7d(tables.web_events(spark, folder), _report_date(spark, folder, run_date))


def story_report_30d(spark: SparkSession, folder: str, run_date: dt.date | None = None) -> DataFrame:
    """30-day story report: traffic and the most-viewed metadata variant per story."""
    return stories.story_report_30d(tables.web_events(spark, folder), _report_date(spark, folder, run_date))


def story_report_90d(spark: SparkSession, folder: str, run_date: dt.date | None = None) -> DataFrame:
    """The 30-day report computed over 90 days."""
    return stories.story_report_90d(tables.web_events(spark, folder), _report_date(spark, folder, run_date))


def story_report_yesterday(spark: SparkSession, folder: str, run_date: dt.date | None = None) -> DataFrame:
    """The report over yesterday alone (feeds the story delta)."""
    return stories.story_report_yesterday(
        tables.web_events(spark, folder), _report_date(spark, folder, run_date)
    )


def story_report_ytd(spark: SparkSession, folder: str, run_date: dt.date | None = None) -> DataFrame:
    """The report from 1 January of yesterday's year (feeds path enrichment)."""
    return stories.story_report_ytd(tables.web_events(spark, folder), _report_date(spark, folder, run_date))


def story_reports_daily(
    spark: SparkSession, folder: str, run_date: dt.date | None = None, markers: tuple[str, ...] = NONPRODUCTION_MARKERS
) -> DataFrame:
    """All five daily story reports from one pass over the export.

    :func:`storylens.plans.jobs.run_story_reports` stores them.
    """
    d = _report_date(spark, folder, run_date)
    return stories.story_reports(tables.web_events(spark, folder), stories.report_windows(d), markers)


def story_report_host_only_urls(spark: SparkSession, folder: str, run_date: dt.date | None = None) -> DataFrame:
    """30-day report keying URLs by mapping only a leading mobile host."""
    return stories.story_report_30d(
        tables.web_events(spark, folder), _report_date(spark, folder, run_date), url_rule=host_only_url
    )


def metadata_variant_counts(spark: SparkSession, folder: str, run_date: dt.date | None = None) -> DataFrame:
    """Per story over 30 days: number of variants and how dominant the top one is."""
    return stories.metadata_variant_counts(story_variants(spark, folder, run_date, 30))


# ---------------------------------------------------------------- attribution


def _path_date(spark, folder, run_date):
    return run_date if run_date is not None else default_path_date(spark, folder)


def flatten_events(spark: SparkSession, folder: str) -> DataFrame:
    """Every event row with its parameter bag as typed, raw columns."""
    return events_ops.flatten_events(tables.web_events(spark, folder))


def purchase_events_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Every purchase: day, subscriber id, session key, browser and time."""
    return events_ops.purchase_events(tables.web_events(spark, folder))


def purchase_paths_daily(spark: SparkSession, folder: str, run_date: dt.date | None = None) -> DataFrame:
    """Yesterday's purchases paired with the buyers' earlier article views."""
    return attribution.purchase_paths(tables.web_events(spark, folder), _report_date(spark, folder, run_date))


def enrich_paths_daily(spark: SparkSession, folder: str, run_date: dt.date | None = None) -> DataFrame:
    """Yesterday's stored paths with metadata from the year-to-date story report."""
    d = _path_date(spark, folder, run_date)
    paths = attribution.paths_of_day(tables.path_loads(spark, folder), d - dt.timedelta(days=1))
    meta = stories.story_metadata_ytd(
        tables.web_events(spark, folder), d, only_articles=attribution.story_ids_of(paths)
    )
    return attribution.enrich_paths(paths, meta)


def _story_delta(spark, folder, d):
    stories_day = stories.story_report_yesterday(tables.web_events(spark, folder), d, ordered=False)
    paths = attribution.paths_of_day(tables.path_loads(spark, folder), d - dt.timedelta(days=1))
    return attribution.story_delta(stories_day, paths)


def story_delta_daily(spark: SparkSession, folder: str, run_date: dt.date | None = None) -> DataFrame:
    """Per story: yesterday's sessions and distinct buyers, the totals' increment."""
    return _story_delta(spark, folder, _path_date(spark, folder, run_date))


def running_totals_merge(spark: SparkSession, folder: str, run_date: dt.date | None = None) -> DataFrame:
    """The previous totals snapshot plus yesterday's story delta, as a new snapshot."""
    d = _path_date(spark, folder, run_date)
    yesterday = d - dt.timedelta(days=1)
    previous = attribution.latest_snapshot_before(tables.path_totals(spark, folder), yesterday)
    return attribution.merge_running_totals(previous, _story_delta(spark, folder, d), yesterday)


def totals_as_of(spark: SparkSession, folder: str, day: dt.date | None = None) -> DataFrame:
    """The running totals as they stood on ``day`` (default: the newest export day)."""
    if day is None:
        day = tables.latest_value(tables.web_events(spark, folder), "event_day")
    return totals.totals_as_of(tables.path_totals(spark, folder), day)


def totals_drift(spark: SparkSession, folder: str, as_of: dt.date | None = None) -> DataFrame:
    """Summed daily buyers in a snapshot (default: the newest) versus lifetime buyers."""
    snaps = tables.path_totals(spark, folder)
    if as_of is None:
        as_of = tables.latest_value(snaps, "as_of_date")
    return totals.totals_drift(snaps, tables.path_loads(spark, folder), as_of)


def totals_metadata_gaps(spark: SparkSession, folder: str, run_date: dt.date | None = None) -> DataFrame:
    """Stories stored in the totals without metadata, with the year-to-date report's."""
    d = _report_date(spark, folder, run_date)
    snaps = tables.path_totals(spark, folder)
    gaps = attribution.story_ids_of(snaps.where(F.col("page_name").isNull()))
    meta = stories.story_metadata_ytd(tables.web_events(spark, folder), d, only_articles=gaps)
    return totals.totals_metadata_gaps(snaps, meta, d)


# ---------------------------------------------------------------- loads, checks, backfills


def event_export_load(spark: SparkSession, folder: str) -> DataFrame:
    """The valid rows of the event export, as the load writes them."""
    return export_load.valid_rows(export_load.read_export(spark, tables.table_path(folder, "web_events")))


def load_readiness(
    spark: SparkSession, folder: str, first: dt.date | None = None, last: dt.date | None = None
) -> DataFrame:
    """Per candidate day (default: every export day) and target: may a load run?"""
    ev = tables.web_events(spark, folder)
    if first is None or last is None:
        lo, hi = ev.agg(F.min("event_day"), F.max("event_day")).first()
        first, last = first or lo, last or hi
    return readiness.load_readiness(
        spark,
        ev,
        tables.path_loads(spark, folder),
        tables.enriched_loads(spark, folder),
        tables.path_totals(spark, folder),
        first,
        last,
    )


def snapshot_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Per table and local day: writes, first and last write, created that day."""
    return readiness.snapshot_freshness(tables.table_versions(spark, folder))


def paths_backfill(
    spark: SparkSession, folder: str, first_run: dt.date | None = None, last_run: dt.date | None = None
) -> DataFrame:
    """Rows a purchase-path backfill appends: every purchase day with events
    and no loaded paths (default: run dates over the whole export)."""
    ev = tables.web_events(spark, folder)
    if first_run is None or last_run is None:
        lo, hi = ev.agg(F.min("event_day"), F.max("event_day")).first()
        first_run = first_run or tables.next_day(lo)
        last_run = last_run or tables.next_day(hi)
    first_day, last_day = first_run - dt.timedelta(days=1), last_run - dt.timedelta(days=1)
    days = readiness.candidate_days(spark, first_day, last_day)
    ready = days.join(readiness.distinct_days(ev, F.col("event_day"), first_day, last_day), "day", "left_semi")
    loaded = readiness.distinct_days(
        tables.path_loads(spark, folder), iso_text_to_date("purchase_date"), first_day, last_day
    )
    todo = ready.join(loaded, "day", "left_anti")
    return attribution.purchase_paths_for_days(ev, first_day, last_day, only_days=todo)


def enrichment_backfill(
    spark: SparkSession, folder: str, first_run: dt.date | None = None, last_run: dt.date | None = None
) -> DataFrame:
    """Rows an enrichment backfill appends: every loaded, not yet enriched
    purchase day (default: run dates over all loaded paths)."""
    paths = tables.path_loads(spark, folder)
    pday = iso_text_to_date("purchase_date")
    if first_run is None or last_run is None:
        lo, hi = paths.agg(F.min(pday), F.max(pday)).first()
        first_run = first_run or tables.next_day(lo)
        last_run = last_run or tables.next_day(hi)
    first_day, last_day = first_run - dt.timedelta(days=1), last_run - dt.timedelta(days=1)
    done = readiness.distinct_days(tables.enriched_loads(spark, folder), F.col("purchase_date"), first_day, last_day)
    todo = paths.withColumn("day", pday).where(F.col("day").between(F.lit(first_day), F.lit(last_day)))
    todo = todo.join(F.broadcast(done), "day", "left_anti").drop("day")
    return history.enrich_paths_batch(tables.web_events(spark, folder), todo)


def late_path_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Path rows that the stored loads lack because the view arrived late.

    :func:`storylens.plans.backfill.late_path_repair` appends them.
    """
    return attribution.late_paths(tables.web_events(spark, folder), tables.path_loads(spark, folder))


def attribution_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """Running totals rebuilt from the export's events alone.

    :func:`storylens.plans.backfill.attribution_rebuild` writes every step.
    """
    ensure_checkpoint_dir(spark)
    return history.rebuilt_totals(tables.web_events(spark, folder))


def totals_replay(
    spark: SparkSession, folder: str, snapshot: dt.date | None = None, end: dt.date | None = None
) -> DataFrame:
    """Totals rebuilt from a stored snapshot (default: the oldest) by merging
    each later loaded purchase day up to ``end`` (default: the newest)."""
    snaps = tables.path_totals(spark, folder)
    paths = tables.path_loads(spark, folder)
    pday = iso_text_to_date("purchase_date")
    if snapshot is None:
        snapshot = snaps.agg(F.min("as_of_date")).first()[0]
    if end is None:
        end = paths.agg(F.max(pday)).first()[0]
    start = snaps.where(F.col("as_of_date") == F.lit(snapshot)).drop("as_of_date")
    if end <= snapshot:
        return start.withColumn("as_of_date", F.lit(snapshot))
    days = readiness.distinct_days(paths, pday, snapshot + dt.timedelta(days=1), end)
    last_merged = days.agg(F.max("day")).first()[0]
    if last_merged is None:
        return start.withColumn("as_of_date", F.lit(snapshot))
    deltas = history.daily_story_deltas(tables.web_events(spark, folder), paths, days)
    return history.replay_totals(start, deltas, last_merged)


def daily_run(spark: SparkSession, folder: str, run_date: dt.date | None = None) -> DataFrame:
    """What the daily run would do for the run date over these tables: per
    step, whether its guards pass and how many rows it would write.

    Nothing is written; :func:`storylens.plans.jobs.daily_run` is the job.
    """
    d = _report_date(spark, folder, run_date)
    yesterday = d - dt.timedelta(days=1)
    ev = tables.web_events(spark, folder)
    paths = tables.path_loads(spark, folder)
    events_ready = not ev.where(F.col("event_day") == F.lit(yesterday)).select("event_day").isEmpty()
    day_paths = attribution.paths_of_day(paths, yesterday)
    paths_loaded = not day_paths.isEmpty()
    rows = []
    windows = stories.report_windows(d)
    # One row a report.
    counts = {r["report"]: r["count"] for r in stories.story_reports(ev, windows).groupBy("report").count().collect()} if events_ready else {}
    for name in windows:
        rows.append((name, d, events_ready, "replace", counts.get(name, 0) if events_ready else None))
    new_paths = attribution.purchase_paths(ev, d)
    path_step = events_ready and not paths_loaded
    rows.append(("purchase_paths", d, path_step, "append", new_paths.count() if path_step else None))
    # Enrichment and totals see the paths as they would stand after the path step.
    paths_after = day_paths if paths_loaded else new_paths
    enriched_done = not tables.enriched_loads(spark, folder).where(F.col("purchase_date") == F.lit(yesterday)).isEmpty()
    have_paths = paths_loaded or (path_step and not new_paths.isEmpty())
    enrich_step = have_paths and not enriched_done
    meta = stories.story_metadata_ytd(ev, d, only_articles=attribution.story_ids_of(paths_after))
    enriched = attribution.enrich_paths(paths_after, meta)
    rows.append(("enriched_paths", d, enrich_step, "append", enriched.count() if enrich_step else None))
    snaps = tables.path_totals(spark, folder)
    merged_already = not snaps.where(F.col("as_of_date") >= F.lit(yesterday)).select("as_of_date").isEmpty()
    merge_step = have_paths and not merged_already
    n = None
    if merge_step:
        delta = attribution.story_delta(stories.story_report_yesterday(ev, d, ordered=False), paths_after)
        previous = attribution.latest_snapshot_before(snaps, yesterday).drop("as_of_date")
        n = attribution.merge_running_totals(previous, delta, yesterday).count()
    rows.append(("running_totals", d, merge_step, "merge", n))
    return spark.createDataFrame(rows, "step string, run_date date, runs boolean, write string, rows bigint")


# ---------------------------------------------------------------- audits


def param_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per parameter key: how often it occurs, in which slot, and repeats within an event."""
    return audits.param_key_audit(tables.web_events(spark, folder))


def publish_date_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Page views and stories per class of publish-date text."""
    return audits.publish_date_audit(tables.web_events(spark, folder))


def nonproduction_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Per day and marker: page views excluded as non-production or URL-less."""
    return audits.nonproduction_traffic(tables.web_events(spark, folder))


def duplicate_event_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per export day: rows, distinct rows and repeated rows."""
    return audits.duplicate_event_audit(tables.web_events(spark, folder))


def late_arrival_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per export day: rows whose local event day is earlier or later."""
    return audits.late_arrival_audit(tables.web_events(spark, folder))


def path_load_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per calendar day of the loaded paths: rows, repeats, buyers, bad ids, loaded."""
    return audits.path_load_audit(spark, tables.path_loads(spark, folder))


def orphan_story_views(spark: SparkSession, folder: str) -> DataFrame:
    """Per day: story page views lacking a usable article id, by defect."""
    return audits.orphan_story_views(tables.web_events(spark, folder))


def repeat_purchase_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per purchase day: purchases, buyers, repeat buyers and anonymous purchases."""
    return audits.repeat_purchase_audit(tables.web_events(spark, folder))


def subscriber_view_share(spark: SparkSession, folder: str) -> DataFrame:
    """Per day: views and readers with and without a subscriber id."""
    return audits.subscriber_view_share(tables.web_events(spark, folder))


# ---------------------------------------------------------------- traffic and readers


def daily_story_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Per day and story: production page views, sessions and readers."""
    return traffic.daily_story_traffic(tables.web_events(spark, folder))


def _run_dates(events: DataFrame, first_run: dt.date | None, last_run: dt.date | None) -> tuple[dt.date, dt.date]:
    """The given run dates, by default those whose yesterday the export holds."""
    if first_run is None or last_run is None:
        lo, hi = events.agg(F.min("event_day"), F.max("event_day")).first()
        first_run = first_run or tables.next_day(lo)
        last_run = last_run or tables.next_day(hi)
    return first_run, last_run


def story_report_history(
    spark: SparkSession, folder: str, first_run: dt.date | None = None, last_run: dt.date | None = None
) -> DataFrame:
    """Rolling 7-day story traffic for every run date (default: over the whole export)."""
    ev = tables.web_events(spark, folder)
    return traffic.story_report_history(ev, *_run_dates(ev, first_run, last_run))


def section_report_history(
    spark: SparkSession, folder: str, first_run: dt.date | None = None, last_run: dt.date | None = None
) -> DataFrame:
    """Rolling 30-day section traffic for every run date (default: over the whole export)."""
    ev = tables.web_events(spark, folder)
    return traffic.section_report_history(ev, *_run_dates(ev, first_run, last_run))


def traffic_cube(spark: SparkSession, folder: str, run_date: dt.date | None = None) -> DataFrame:
    """30-day traffic by section, device and medium, with every subtotal."""
    return traffic.traffic_cube(tables.web_events(spark, folder), _report_date(spark, folder, run_date))


def session_table(spark: SparkSession, folder: str) -> DataFrame:
    """One row per reading session of the export."""
    return sessions.session_table(tables.web_events(spark, folder))


def reader_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """One row per browser of the export."""
    return sessions.reader_profiles(tables.web_events(spark, folder))


def subscription_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Per week of first story read: readers, those offered a subscription, buyers."""
    return sessions.subscription_funnel(tables.web_events(spark, folder))


def story_headline_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every story's headlines over the export, as dated versions."""
    ev = tables.web_events(spark, folder)
    return headlines.story_headline_history(ev, *ev.agg(F.min("event_day"), F.max("event_day")).first())


def section_report(spark: SparkSession, folder: str, run_date: dt.date | None = None) -> DataFrame:
    """Per cleaned section over 30 days: story views, sessions, readers, stories."""
    return traffic.section_report(tables.web_events(spark, folder), _report_date(spark, folder, run_date))


def author_report(spark: SparkSession, folder: str, run_date: dt.date | None = None) -> DataFrame:
    """Per byline over 30 days: story views, readers, stories."""
    return traffic.author_report(tables.web_events(spark, folder), _report_date(spark, folder, run_date))


def hourly_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Production page views and readers per local date and hour."""
    return traffic.hourly_traffic(tables.web_events(spark, folder))


def session_depth(spark: SparkSession, folder: str, run_date: dt.date | None = None) -> DataFrame:
    """Sessions by number of production page views over 30 days."""
    return traffic.session_depth(tables.web_events(spark, folder), _report_date(spark, folder, run_date))


def new_vs_returning_readers(spark: SparkSession, folder: str) -> DataFrame:
    """Per day: first-time versus returning browsers."""
    return traffic.new_vs_returning_readers(tables.web_events(spark, folder))


def daily_active_readers(spark: SparkSession, folder: str) -> DataFrame:
    """Per day: distinct readers that day and over the seven days ending then."""
    return traffic.daily_active_readers(tables.web_events(spark, folder))


def reader_retention_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly first-view cohorts and their returns in later weeks."""
    return traffic.reader_retention_cohorts(tables.web_events(spark, folder))


def device_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Per day and device category: page views, readers, purchases."""
    return traffic.device_traffic(tables.web_events(spark, folder))


def story_lifetime_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Production story views by the story's age in days."""
    return traffic.story_lifetime_curve(tables.web_events(spark, folder))


def publish_hour_performance(spark: SparkSession, folder: str, run_date: dt.date | None = None) -> DataFrame:
    """30-day story traffic by labelled publication hour."""
    report = stories.story_report_30d(tables.web_events(spark, folder), _report_date(spark, folder, run_date), ordered=False)
    return traffic.performance_by(report, "time_published_24hr")


def publish_weekday_performance(spark: SparkSession, folder: str, run_date: dt.date | None = None) -> DataFrame:
    """30-day story traffic by publication weekday."""
    report = stories.story_report_30d(tables.web_events(spark, folder), _report_date(spark, folder, run_date), ordered=False)
    return traffic.performance_by(report, "publish_dow")


def traffic_source_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Per acquisition source and medium: views, readers, purchases, buyers."""
    return traffic.traffic_source_purchases(tables.web_events(spark, folder))


def story_next_article(spark: SparkSession, folder: str, run_date: dt.date | None = None) -> DataFrame:
    """Which story readers open next within a session, over 30 days."""
    return traffic.story_next_article(tables.web_events(spark, folder), _report_date(spark, folder, run_date))


def top_stories_per_section(spark: SparkSession, folder: str, run_date: dt.date | None = None) -> DataFrame:
    """The ten most-viewed stories of each section in the 7-day report."""
    report = stories.story_report_7d(tables.web_events(spark, folder), _report_date(spark, folder, run_date), ordered=False)
    return traffic.top_stories_per_section(report)


def article_pagerank(spark: SparkSession, folder: str, run_date: dt.date | None = None) -> DataFrame:
    """Stories ranked by PageRank over the 30-day next-story graph."""
    nxt = story_next_article(spark, folder, run_date)
    edges = nxt.select(F.col("from_article").alias("src"), F.col("to_article").alias("dst"), F.col("transitions").alias("weight"))
    return graph.pagerank(spark, edges).select(F.col("node").alias("article_id"), "rank")


# ---------------------------------------------------------------- purchase-path analytics


# ---------------------------------------------------------------- approximate


def approx_story_users(spark: SparkSession, folder: str, run_date: dt.date | None = None) -> DataFrame:
    """Per story over 30 days: exact views and estimated distinct readers."""
    return approx.approx_story_users(tables.web_events(spark, folder), _report_date(spark, folder, run_date))


def approx_section_sessions(spark: SparkSession, folder: str, run_date: dt.date | None = None) -> DataFrame:
    """Per section over 90 days: estimated distinct sessions of story views."""
    return approx.approx_section_sessions(tables.web_events(spark, folder), _report_date(spark, folder, run_date))


def approx_top_stories(spark: SparkSession, folder: str, run_date: dt.date | None = None) -> DataFrame:
    """The twenty most-viewed stories of the last 30 days."""
    return approx.approx_top_stories(tables.web_events(spark, folder), _report_date(spark, folder, run_date))


def approx_days_before_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per purchase day: approximate quantiles of the day offsets of reads."""
    return approx.approx_days_before_quantiles(tables.path_loads(spark, folder))


# ---------------------------------------------------------------- streams


def _stream_root(spark: SparkSession, name: str) -> str:
    return os.path.join(ensure_checkpoint_dir(spark), f"{name}-{uuid.uuid4().hex}")


def _drain(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


_ALL_AVAILABLE = {"availableNow": True}


def stream_story_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Per-day, per-story traffic maintained from the event stream (drained once)."""
    root = _stream_root(spark, "stream_story_traffic")
    _drain(stream_traffic.start_story_traffic(stream_sources.event_stream(spark, folder), root, _ALL_AVAILABLE))
    return stream_traffic.story_traffic_result(spark, root)


def stream_minute_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Page views and readers per event-time minute, from the event stream."""
    root = _stream_root(spark, "stream_minute_traffic")
    _drain(stream_traffic.start_minute_traffic(stream_sources.event_stream(spark, folder), root, _ALL_AVAILABLE))
    return stream_traffic.minute_traffic_result(spark, root)


def stream_nonproduction_share(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly share of non-production page views, from the event stream."""
    root = _stream_root(spark, "stream_nonproduction_share")
    _drain(stream_traffic.start_nonproduction_share(stream_sources.event_stream(spark, folder), root, _ALL_AVAILABLE))
    return stream_traffic.nonproduction_share_result(spark, root)


def stream_purchase_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Purchase paths emitted by a stream-stream join of purchases and views."""
    root = _stream_root(spark, "stream_purchase_paths")
    _drain(stream_paths.start_purchase_paths(stream_sources.event_stream(spark, folder), root, _ALL_AVAILABLE))
    return stream_paths.purchase_paths_result(spark, root)


def stream_running_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per-story buyer totals maintained from the stream of daily path loads."""
    root = _stream_root(spark, "stream_running_totals")
    _drain(stream_totals.start_running_totals(stream_sources.path_load_stream(spark, folder), root, _ALL_AVAILABLE))
    return stream_totals.running_totals_result(spark, root)


# ---------------------------------------------------------------- models


def markov_path_attribution(spark: SparkSession, folder: str, run_date: dt.date | None = None) -> DataFrame:
    """Per story: removal effect and credit in the path-level Markov chain of
    buyer and non-buyer reading paths over 30 days."""
    d = _report_date(spark, folder, run_date)
    return credit_models.markov_removal_effects(tables.path_loads(spark, folder), tables.web_events(spark, folder), d)


def shapley_section_attribution(spark: SparkSession, folder: str, run_date: dt.date | None = None) -> DataFrame:
    """Per section: Shapley credit of the 30-day conversions."""
    d = _report_date(spark, folder, run_date)
    return credit_models.shapley_section_credit(tables.path_loads(spark, folder), tables.web_events(spark, folder), d)


def story_traffic_forecast(spark: SparkSession, folder: str, run_date: dt.date | None = None) -> DataFrame:
    """Each story's page views forecast for the next seven days."""
    return forecast.story_traffic_forecast(tables.web_events(spark, folder), _report_date(spark, folder, run_date))


def enrichment_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored purchase day: path rows the enrichment keeps, and why it drops the rest."""
    return history.enrichment_coverage(tables.web_events(spark, folder), tables.path_loads(spark, folder))


# ---------------------------------------------------------------- audiences


def exact_reach_any_window(spark: SparkSession, folder: str) -> DataFrame:
    """Each section's distinct readers for every range of days."""
    return audiences.exact_reach_any_window(tables.web_events(spark, folder))


def audience_overlap(spark: SparkSession, folder: str, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """Readers that each two sections share, by default over the newest 30 days.

    All days are summarised and stored; the answer comes from the stored summaries.
    """
    events = tables.web_events(spark, folder)
    stored = os.path.join(ensure_checkpoint_dir(spark), f"section-readers-{uuid.uuid4().hex}")
    audiences.store_daily_summaries(events, stored)
    last = last or tables.latest_value(events, "event_day")
    return audiences.audience_overlap(spark.read.parquet(stored), first or last - dt.timedelta(days=29), last)


def traffic_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Hours in which a section's traffic left its usual level."""
    return anomalies.traffic_anomalies(tables.web_events(spark, folder))


def live_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Reading sessions kept current from the event stream, and whether each has ended."""
    root = _stream_root(spark, "live_sessions")
    _drain(stream_sessions.start_live_sessions(stream_sources.event_stream(spark, folder), root, _ALL_AVAILABLE))
    return stream_sessions.live_sessions_result(spark, root)


# ---------------------------------------------------------------- subscribing


def time_to_purchase_curve(spark: SparkSession, folder: str) -> DataFrame:
    """The share of readers not yet subscribed, by days since their first story."""
    return subscribing.time_to_purchase_curve(tables.web_events(spark, folder))


def paywall_simulation(spark: SparkSession, folder: str) -> DataFrame:
    """Readers and views that each monthly limit of free stories would stop."""
    return subscribing.paywall_simulation(tables.web_events(spark, folder))


def campaign_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Views, readers and purchases of each campaign link."""
    return subscribing.campaign_attribution(tables.web_events(spark, folder))


def reading_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Orders in which buyers discover sections before they subscribe."""
    return subscribing.reading_patterns(tables.web_events(spark, folder))


# ---------------------------------------------------------------- readers and stories


def reader_identities(spark: SparkSession, folder: str) -> DataFrame:
    """The person behind each browser, by shared subscriber accounts."""
    return identities.reader_identities(tables.web_events(spark, folder))


def reader_erasure(spark: SparkSession, folder: str, readers: DataFrame | None = None, target: str | None = None) -> DataFrame:
    """What erasing readers takes from each table; by default, readers who stayed away for 60 days.

    The tables without them are written to ``target``, by default a new folder.
    """
    return erase_readers(spark, folder, target or shared_folder(spark, "erased"), readers)


def story_communities(spark: SparkSession, folder: str, run_date: dt.date | None = None) -> DataFrame:
    """Groups of stories that readers open one after another."""
    moves = stored(story_next_article(spark, folder, run_date), "story-moves")
    groups = communities.communities(moves.select("from_article", "to_article", "transitions"))
    return groups.withColumnRenamed("node", "article_id")
