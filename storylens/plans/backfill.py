"""Restartable backfills and the running-totals replay.

Each backfill first lists, with the readiness checks, the days still
missing from its target, then loads them in chunks of consecutive days:
one Spark job per chunk, each chunk committed as its own partitions.  A
stopped run loses at most the chunk in flight; rerunning lists the missing
days again and continues with exactly those, so no day is loaded twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storylens import schemas
from storylens.functions import iso_text_to_date
from storylens.operators import attribution, history, readiness
from storylens.plans import jobs
from storylens.plans.jobs import StepResult, Warehouse
from storylens.sources import sinks

PATHS_WITH_ARRIVAL = T.StructType([*schemas.PURCHASE_PATHS.fields, T.StructField("arrival_day", T.DateType())])


def _chunks(days: list[dt.date], size: int) -> list[list[dt.date]]:
    return [days[i : i + size] for i in range(0, len(days), size)]


def missing_path_days(spark: SparkSession, wh: Warehouse, first_run: dt.date, last_run: dt.date) -> list[dt.date]:
    """Purchase days of run dates ``[first_run, last_run]`` with events and no loaded paths."""
    days = readiness.candidate_days(spark, first_run - dt.timedelta(days=1), last_run - dt.timedelta(days=1))
    ready = readiness.days_with_data(days, jobs.events(spark, wh), F.col("event_day"))
    todo = readiness.days_not_loaded(ready, jobs.paths_table(spark, wh), iso_text_to_date("purchase_date"))
    # At most one row per day of the range.
    return sorted(r["day"] for r in todo.collect())


def paths_backfill(
    spark: SparkSession, wh: Warehouse, first_run: dt.date, last_run: dt.date, days_per_job: int = 7
) -> list[StepResult]:
    """Loads the purchase paths of every missing day, oldest first."""
    results = []
    for chunk in _chunks(missing_path_days(spark, wh, first_run, last_run), days_per_job):
        only = spark.createDataFrame([(d,) for d in chunk], "day date")
        rows = attribution.purchase_paths_for_days(
            jobs.events(spark, wh),
            chunk[0],
            chunk[-1],
            wh.settings.lookback_days,
            only_days=only,
        )
        sinks.append_daily(rows, wh.path("purchase_paths"), attribution.PATH_COLUMNS, "purchase_date")
        jobs._log(spark, wh, "purchase_paths", "attribution", False, None, chunk[-1] + dt.timedelta(days=1))
        results += [StepResult("purchase_paths", d + dt.timedelta(days=1), True, "appended") for d in chunk]
    return results


def late_path_repair(spark: SparkSession, wh: Warehouse) -> list[StepResult]:
    """Adds to the loaded purchase days the paths whose views arrived too late for them.

    Late rows carry their ``arrival_day``, which the daily loads' rows don't have.
    So the repair replaces each affected day by its daily rows and all late ones
    known now, and a rerun adds no row twice.
    """
    late = attribution.late_paths(jobs.events(spark, wh), jobs.paths_table(spark, wh), wh.settings.lookback_days).persist()
    try:
        # At most one row per loaded day.
        counts = {r["purchase_date"]: r["count"] for r in late.groupBy("purchase_date").count().collect()}
        if counts:
            loads = jobs.read_or_empty(spark, wh.path("purchase_paths"), PATHS_WITH_ARRIVAL)
            kept = loads.where(F.col("arrival_day").isNull() & F.col("purchase_date").isin(list(counts)))
            sinks.load_partitions(kept.unionByName(late), wh.path("purchase_paths"), "purchase_date")
    finally:
        late.unpersist()
    days = {dt.date.fromisoformat(day): n for day, n in sorted(counts.items())}
    return [StepResult("purchase_paths", day + dt.timedelta(days=1), True, "late rows", n) for day, n in days.items()]


def attribution_rebuild(spark: SparkSession, wh: Warehouse) -> list[StepResult]:
    """Purchase paths, enriched paths and running totals of the whole export, from
    its events alone, in a warehouse of their own.

    Each step goes on from what is stored, so a stopped run can be started again.
    """
    first, last = jobs.events(spark, wh).agg(F.min("event_day"), F.max("event_day")).first()
    runs = first + dt.timedelta(days=1), last + dt.timedelta(days=1)
    results = paths_backfill(spark, wh, *runs) + enrichment_backfill(spark, wh, *runs)
    newest = jobs.totals_table(spark, wh).agg(F.max("as_of_date")).first()[0]
    return results + _merge_loaded_days(spark, wh, newest + dt.timedelta(days=1) if newest else first, last)


def _merge_loaded_days(spark: SparkSession, wh: Warehouse, first: dt.date, last: dt.date, table: str = "running_totals") -> list[StepResult]:
    """Merges each loaded purchase day of a range into the totals, oldest first."""
    if first > last:
        return []
    days = readiness.candidate_days(spark, first, last)
    loaded = readiness.days_with_data(days, jobs.paths_table(spark, wh), iso_text_to_date("purchase_date"))
    # At most one row per day of the range.
    todo = sorted(r["day"] for r in loaded.collect())
    return [jobs.merge_day(spark, wh, day + dt.timedelta(days=1), table=table) for day in todo]


def missing_enrichment_days(spark: SparkSession, wh: Warehouse, first_run: dt.date, last_run: dt.date) -> list[dt.date]:
    days = readiness.candidate_days(spark, first_run - dt.timedelta(days=1), last_run - dt.timedelta(days=1))
    ready = readiness.days_with_data(days, jobs.paths_table(spark, wh), iso_text_to_date("purchase_date"))
    todo = readiness.days_not_loaded(ready, jobs.enriched_table(spark, wh), F.col("purchase_date"))
    return sorted(r["day"] for r in todo.collect())


def enrichment_backfill(
    spark: SparkSession, wh: Warehouse, first_run: dt.date, last_run: dt.date, days_per_job: int = 7
) -> list[StepResult]:
    """Enriches every loaded, not yet enriched purchase day, oldest first."""
    results = []
    for chunk in _chunks(missing_enrichment_days(spark, wh, first_run, last_run), days_per_job):
        wanted = spark.createDataFrame([(d.isoformat(),) for d in chunk], "purchase_date string")
        paths = jobs.paths_table(spark, wh).join(F.broadcast(wanted), "purchase_date", "left_semi")
        rows = history.enrich_paths_batch(jobs.events(spark, wh), paths, wh.settings.markers)
        sinks.append_daily(rows, wh.path("enriched_paths"), schemas.ENRICHED_PATHS.fieldNames(), "purchase_date")
        jobs._log(spark, wh, "enriched_paths", "attribution", False, None, chunk[-1] + dt.timedelta(days=1))
        results += [StepResult("enriched_paths", d + dt.timedelta(days=1), True, "appended") for d in chunk]
    return results


def totals_replay(
    spark: SparkSession, wh: Warehouse, end_day: dt.date, snapshot: dt.date | None = None
) -> list[StepResult]:
    """Merges every loaded purchase day after a snapshot, up to ``end_day``, one
    snapshot per merged day.

    Without ``snapshot`` the running totals go on from their newest snapshot.
    With it, the totals are rebuilt from that day's rows in a table of their
    own (:func:`replay_table`), and the stored snapshots stay as they are.
    Each merge reads the snapshot the previous one wrote, so lineage never
    grows; a rerun starts after the newest snapshot written.
    """
    table = "running_totals"
    if snapshot is not None:
        table = replay_table(snapshot)
        if jobs.totals_table(spark, wh, table).isEmpty():
            start = jobs.totals_table(spark, wh).where(F.col("as_of_date") == F.lit(snapshot))
            sinks.load_partitions(start, wh.path(table), "as_of_date")
    newest = jobs.totals_table(spark, wh, table).agg(F.max("as_of_date")).first()[0]
    if newest is None:
        raise ValueError("totals replay needs a stored snapshot to start from")
    return _merge_loaded_days(spark, wh, newest + dt.timedelta(days=1), end_day, table)


def replay_table(snapshot: dt.date) -> str:
    """The table of totals rebuilt from the snapshot of that day."""
    return f"running_totals_from_{snapshot:%Y%m%d}"
