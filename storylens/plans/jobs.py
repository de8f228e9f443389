"""The daily jobs: check readiness, transform, write.

A :class:`Warehouse` names where the event export lives and the folder of
tables the jobs write.  Each job checks its guards with small Spark jobs,
computes its output as one lazy plan and writes it; it returns a
:class:`StepResult` saying what it did.  Guards make every job safe to
rerun: a day already loaded is never loaded again.

The run date ``D`` is always an argument (no job reads the clock);
"yesterday" is ``D-1``.
"""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import dataclass
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storylens import schemas
from storylens.config import REPORT_TZ, Settings
from storylens.functions import iso_text_to_date
from storylens.operators import attribution, stories
from storylens.sources import sinks

REPORTS = {
    "story_report_7d": stories.story_report_7d,
    "story_report_30d": stories.story_report_30d,
    "story_report_90d": stories.story_report_90d,
    "story_report_yesterday": stories.story_report_yesterday,
    "story_report_ytd": stories.story_report_ytd,
}


def run_date_at(instant: dt.datetime, tz: str = REPORT_TZ) -> dt.date:
    """The run date of a job started at ``instant``: its calendar day in ``tz``.

    The jobs never read the clock themselves; a scheduler passes this.
    """
    if instant.tzinfo is None:
        raise ValueError("instant needs a time zone")
    return instant.astimezone(ZoneInfo(tz)).date()


@dataclass(frozen=True)
class Warehouse:
    """Where the jobs read the event export and write their tables."""

    events_path: str
    root: str
    settings: Settings = Settings()

    def path(self, table: str) -> str:
        return os.path.join(self.root, table)

    @property
    def log_path(self) -> str:
        return self.path("table_versions")


@dataclass(frozen=True)
class StepResult:
    table: str
    day: dt.date
    ran: bool
    reason: str
    rows: int | None = None


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """The table at ``path`` with its declared schema; empty if not written yet."""
    if _exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def events(spark: SparkSession, wh: Warehouse) -> DataFrame:
    return spark.read.schema(schemas.WEB_EVENTS).parquet(wh.events_path)


def has_event_day(spark: SparkSession, wh: Warehouse, day: dt.date) -> bool:
    return not events(spark, wh).where(F.col("event_day") == F.lit(day)).select("event_day").isEmpty()


def write_log(spark: SparkSession, wh: Warehouse) -> DataFrame:
    return read_or_empty(spark, wh.log_path, sinks.WRITE_LOG)


def written_for(spark: SparkSession, wh: Warehouse, table: str, run_date: dt.date) -> bool:
    """Did the write log record a write of ``table`` for ``run_date``?"""
    log = write_log(spark, wh).where((F.col("table_name") == table) & (F.col("run_date") == F.lit(run_date)))
    return not log.isEmpty()


def stored_report(spark: SparkSession, wh: Warehouse, name: str, run_date: dt.date) -> DataFrame | None:
    """The story report ``name`` as stored, if its newest write was for ``run_date``.

    Reports are replaced whole, so after a run for another date the table holds
    that date's report.
    """
    log = write_log(spark, wh).where(F.col("table_name") == name)
    if log.agg(F.max_by("run_date", "last_modified_time")).first()[0] != run_date:
        return None
    return spark.read.parquet(wh.path(name))


def _log(spark, wh, table, dataset, created, rows, run_date):
    sinks.log_write(spark, wh.log_path, table, dataset, created, rows, run_date, existing=write_log(spark, wh))


def run_story_report(spark: SparkSession, wh: Warehouse, name: str, run_date: dt.date) -> StepResult:
    """Rebuilds one story report when yesterday's events exist and the report
    was not written yet on the run date."""
    yesterday = run_date - dt.timedelta(days=1)
    if not has_event_day(spark, wh, yesterday):
        return StepResult(name, run_date, False, "no events for yesterday")
    if written_for(spark, wh, name, run_date):
        return StepResult(name, run_date, False, "already written today")
    report = REPORTS[name](events(spark, wh), run_date, markers=wh.settings.markers)
    sinks.replace_snapshot(report, wh.path(name))
    rows = spark.read.parquet(wh.path(name)).count()
    _log(spark, wh, name, "reporting", True, rows, run_date)
    return StepResult(name, run_date, True, "replaced", rows)


def paths_table(spark: SparkSession, wh: Warehouse) -> DataFrame:
    return read_or_empty(spark, wh.path("purchase_paths"), schemas.PURCHASE_PATHS)


def enriched_table(spark: SparkSession, wh: Warehouse) -> DataFrame:
    return read_or_empty(spark, wh.path("enriched_paths"), schemas.ENRICHED_PATHS)


def totals_table(spark: SparkSession, wh: Warehouse, table: str = "running_totals") -> DataFrame:
    return read_or_empty(spark, wh.path(table), schemas.RUNNING_TOTALS)


def _holds_path_day(paths: DataFrame, day: dt.date) -> bool:
    return not paths.where(F.col("purchase_date") == F.lit(day.isoformat())).select("purchase_date").isEmpty()


def run_purchase_paths(spark: SparkSession, wh: Warehouse, run_date: dt.date) -> StepResult:
    """Loads yesterday's purchase paths once."""
    yesterday = run_date - dt.timedelta(days=1)
    if not has_event_day(spark, wh, yesterday):
        return StepResult("purchase_paths", run_date, False, "no events for yesterday")
    if _holds_path_day(paths_table(spark, wh), yesterday):
        return StepResult("purchase_paths", run_date, False, "day already loaded")
    rows = attribution.purchase_paths(events(spark, wh), run_date, wh.settings.lookback_days)
    sinks.append_daily(rows, wh.path("purchase_paths"), attribution.PATH_COLUMNS, "purchase_date")
    n = _holds_rows(paths_table(spark, wh).where(F.col("purchase_date") == yesterday.isoformat()))
    _log(spark, wh, "purchase_paths", "attribution", False, n, run_date)
    return StepResult("purchase_paths", run_date, True, "appended", n)


def _holds_rows(df: DataFrame) -> int:
    return df.count()


def run_enrichment(spark: SparkSession, wh: Warehouse, run_date: dt.date) -> StepResult:
    """Enriches yesterday's loaded paths once, with the year-to-date report.

    The stored report serves when it is this run date's; otherwise the metadata
    of the stories in the paths is computed from the events.
    """
    yesterday = run_date - dt.timedelta(days=1)
    paths = paths_table(spark, wh)
    if not _holds_path_day(paths, yesterday):
        return StepResult("enriched_paths", run_date, False, "no paths for yesterday")
    done = enriched_table(spark, wh).where(F.col("purchase_date") == F.lit(yesterday))
    if not done.isEmpty():
        return StepResult("enriched_paths", run_date, False, "day already enriched")
    day_paths = attribution.paths_of_day(paths, yesterday)
    meta = stored_report(spark, wh, "story_report_ytd", run_date)
    if meta is None:
        ids = attribution.story_ids_of(day_paths)
        meta = stories.story_metadata_ytd(events(spark, wh), run_date, only_articles=ids, markers=wh.settings.markers)
    rows = attribution.enrich_paths(day_paths, meta)
    sinks.append_daily(rows, wh.path("enriched_paths"), schemas.ENRICHED_PATHS.fieldNames(), "purchase_date")
    n = enriched_table(spark, wh).where(F.col("purchase_date") == F.lit(yesterday)).count()
    _log(spark, wh, "enriched_paths", "attribution", False, n, run_date)
    return StepResult("enriched_paths", run_date, True, "appended", n)


def merge_day(
    spark: SparkSession, wh: Warehouse, run_date: dt.date, require_paths: bool = True, table: str = "running_totals"
) -> StepResult:
    """Merges yesterday's story delta into the running totals once.

    The previous state is the newest stored snapshot before yesterday; the
    result is written as the partition ``as_of_date = yesterday``.  With
    ``require_paths`` (the default) a day without loaded paths is skipped,
    and its sessions are never added.  Sessions come from the stored one-day
    report when it is this run date's, else from the events.  ``table`` names
    the totals to read and write.
    """
    yesterday = run_date - dt.timedelta(days=1)
    paths = paths_table(spark, wh)
    if require_paths and not _holds_path_day(paths, yesterday):
        return StepResult(table, run_date, False, "no paths for yesterday")
    totals = totals_table(spark, wh, table)
    if not totals.where(F.col("as_of_date") >= F.lit(yesterday)).select("as_of_date").isEmpty():
        return StepResult(table, run_date, False, "already merged")
    stories_day = stored_report(spark, wh, "story_report_yesterday", run_date)
    if stories_day is None:
        stories_day = stories.story_report_yesterday(events(spark, wh), run_date, ordered=False, markers=wh.settings.markers)
    delta = attribution.story_delta(stories_day, attribution.paths_of_day(paths, yesterday))
    previous = attribution.latest_snapshot_before(totals, yesterday).drop("as_of_date")
    merged = attribution.merge_running_totals(previous, delta, yesterday)
    sinks.load_partitions(merged, wh.path(table), "as_of_date")
    n = totals_table(spark, wh, table).where(F.col("as_of_date") == F.lit(yesterday)).count()
    _log(spark, wh, table, "attribution", False, n, run_date)
    return StepResult(table, run_date, True, "merged", n)


def run_story_reports(spark: SparkSession, wh: Warehouse, run_date: dt.date) -> list[StepResult]:
    """Rebuilds every due story report from one pass over the event export.

    The reports' windows overlap (the 90-day and year-to-date windows hold
    the others), so one plan computes all of them; its rows are kept while
    each report is written to its own table.
    """
    yesterday = run_date - dt.timedelta(days=1)
    windows = stories.report_windows(run_date)
    if not has_event_day(spark, wh, yesterday):
        return [StepResult(name, run_date, False, "no events for yesterday") for name in windows]
    due = [name for name in windows if not written_for(spark, wh, name, run_date)]
    results = [
        StepResult(name, run_date, False, "already written today") for name in windows if name not in due
    ]
    if not due:
        return results
    reports = stories.story_reports(events(spark, wh), {name: windows[name] for name in due}, wh.settings.markers).persist()
    try:
        for name in due:
            report = reports.where(F.col("report") == name).drop("report")
            sinks.replace_snapshot(stories.order_by_pageviews(report), wh.path(name))
            rows = spark.read.parquet(wh.path(name)).count()
            _log(spark, wh, name, "reporting", True, rows, run_date)
            results.append(StepResult(name, run_date, True, "replaced", rows))
    finally:
        reports.unpersist()
    order = list(windows)
    return sorted(results, key=lambda r: order.index(r.table))


def daily_run(spark: SparkSession, wh: Warehouse, run_date: dt.date) -> list[StepResult]:
    """The daily entry point: reports, then paths, enrichment and totals, in order."""
    results = run_story_reports(spark, wh, run_date)
    results.append(run_purchase_paths(spark, wh, run_date))
    results.append(run_enrichment(spark, wh, run_date))
    results.append(merge_day(spark, wh, run_date))
    return results


def results_frame(spark: SparkSession, results: list[StepResult]) -> DataFrame:
    return spark.createDataFrame(
        [(r.table, r.day, r.ran, r.reason, r.rows) for r in results],
        "table string, run_date date, ran boolean, reason string, rows bigint",
    )


def seed_from(spark: SparkSession, wh: Warehouse, paths: DataFrame, enriched: DataFrame, totals: DataFrame) -> None:
    """Copies earlier loads (for example exported history) into the warehouse tables."""
    sinks.load_partitions(
        paths.withColumn("purchase_date", F.date_format(iso_text_to_date("purchase_date"), "yyyy-MM-dd")),
        wh.path("purchase_paths"),
        "purchase_date",
    )
    sinks.load_partitions(enriched, wh.path("enriched_paths"), "purchase_date")
    sinks.load_partitions(totals, wh.path("running_totals"), "as_of_date")
