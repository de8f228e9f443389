"""Streams resume from their checkpoint without losing or double-counting rows."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F

from storylens.operators import traffic
from storylens.schemas import WEB_EVENTS
from storylens.sources import tables
from storylens.streaming import paths as stream_paths
from storylens.streaming import sessions
from storylens.streaming import sources as stream_sources
from storylens.streaming import traffic as stream_traffic
from tests.compare import duckdb_rows, normalized
from storylens import catalog

ALL = {"availableNow": True}


def _split_export(spark, folder, out, parts=3):
    """Writes the export as ``parts`` files by export day, as daily files arrive."""
    ev = tables.web_events(spark, folder)
    days = sorted(r[0] for r in ev.select("event_day").distinct().collect())
    size = -(-len(days) // parts)
    chunks = [days[i : i + size] for i in range(0, len(days), size)]
    staged = []
    for i, chunk in enumerate(chunks):
        path = os.path.join(out, f"stage-{i}")
        ev.where(F.col("event_day").isin(chunk)).coalesce(1).write.parquet(path)
        staged.append(path)
    return staged


def _publish(staged_dir, inbox, i):
    """Copies one staged file into the stream's folder under the table's name."""
    name = [f for f in os.listdir(staged_dir) if f.endswith(".parquet")][0]
    shutil.copyfile(os.path.join(staged_dir, name), os.path.join(inbox, f"web_events-{i}.parquet"))


def _rows(df):
    return normalized(df.collect())


def test_story_traffic_stream_resumes(spark, sf001, scratch):
    inbox = os.path.join(scratch, "inbox")
    os.makedirs(inbox)
    staged = _split_export(spark, sf001, scratch)
    root = os.path.join(scratch, "story")
    for i, path in enumerate(staged):
        _publish(path, inbox, i)
        q = stream_traffic.start_story_traffic(stream_sources.event_stream(spark, inbox), root, ALL)
        q.awaitTermination()
    expected = traffic.daily_story_traffic(tables.web_events(spark, sf001))
    got = stream_traffic.story_traffic_result(spark, root)
    assert _rows(got.select(*expected.columns)) == _rows(expected)
    # Running again with nothing new changes nothing.
    stream_traffic.start_story_traffic(stream_sources.event_stream(spark, inbox), root, ALL).awaitTermination()
    assert _rows(stream_traffic.story_traffic_result(spark, root).select(*expected.columns)) == _rows(expected)


def test_event_stream_reads_declared_schema(spark, sf001):
    s = stream_sources.event_stream(spark, sf001)
    assert s.isStreaming and s.schema == WEB_EVENTS


def test_running_totals_stream_ignores_a_day_loaded_twice(spark, sf001, scratch):
    from storylens.streaming import totals as stream_totals

    inbox = os.path.join(scratch, "loads")
    os.makedirs(inbox)
    paths = tables.path_loads(spark, sf001)
    days = sorted(r[0] for r in paths.select("purchase_date").distinct().collect())
    first_half, second_half = days[: len(days) // 2], days[len(days) // 2 :]
    root = os.path.join(scratch, "totals")
    # The second half arrives, then the first half, then the first half again.
    for i, chunk in enumerate([second_half, first_half, first_half]):
        staged = os.path.join(scratch, f"stage-{i}")
        paths.where(F.col("purchase_date").isin(chunk)).coalesce(1).write.parquet(staged)
        name = [f for f in os.listdir(staged) if f.endswith(".parquet")][0]
        shutil.copyfile(os.path.join(staged, name), os.path.join(inbox, f"path_loads-{i}.parquet"))
        q = stream_totals.start_running_totals(stream_sources.path_load_stream(spark, inbox), root, ALL)
        q.awaitTermination()
    got = stream_totals.running_totals_result(spark, root)
    _, expected = duckdb_rows(sf001, catalog.sql_statements()["stream_running_totals"])
    assert _rows(got) == normalized(expected)


def test_compacted_log_reads_the_same(spark, sf001, scratch):
    from storylens.streaming import state_log

    inbox = os.path.join(scratch, "inbox")
    os.makedirs(inbox)
    staged = _split_export(spark, sf001, scratch)
    root = os.path.join(scratch, "story")
    log = os.path.join(root, "log")
    keys = ["event_day", "article_id", "user_pseudo_id", "ga_session_id"]
    for i, path in enumerate(staged):
        _publish(path, inbox, i)
        stream_traffic.start_story_traffic(stream_sources.event_stream(spark, inbox), root, ALL).awaitTermination()
        if i == 1:
            assert state_log.compact(spark, log, stream_traffic.STORY_GRAIN, keys) is not None
    expected = traffic.daily_story_traffic(tables.web_events(spark, sf001))
    got = stream_traffic.story_traffic_result(spark, root)
    assert _rows(got.select(*expected.columns)) == _rows(expected)


@pytest.mark.parametrize("name", ["stream_story_traffic", "stream_minute_traffic", "stream_nonproduction_share", "stream_purchase_paths", "stream_running_totals"])
def test_streams_read_tables_stored_as_folders(spark, sf0001, scratch, name):
    query = getattr(catalog, name)
    table = "path_loads" if name == "stream_running_totals" else "web_events"
    rows = spark.read.parquet(f"{sf0001}/{table}.parquet")
    by_day = "purchase_date" if table == "path_loads" else "event_day"
    rows.repartition(3).write.parquet(f"{scratch}/plain/{table}.parquet")
    rows.repartition(by_day).write.partitionBy(by_day).parquet(f"{scratch}/by_day/{table}.parquet")
    expected = _rows(query(spark, sf0001))
    assert expected
    assert _rows(query(spark, f"{scratch}/plain")) == expected
    assert _rows(query(spark, f"{scratch}/by_day")) == expected


@pytest.mark.parametrize("zone", ["UTC", "America/Chicago"])
def test_pairs_reach_back_720_hours_across_a_clock_change(spark, zone):
    hour = 3_600_000_000
    bought = int(dt.datetime(2026, 3, 20, 12, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000

    def event(name, at):
        story = [("article_id", (None, 7))] if name == "page_view" else []
        return (dt.date(2026, 3, 20), "20260320", at, name, "u", story, 1, None, None)

    views = [event("page_view", bought - 720 * hour - 1), event("page_view", bought - 720 * hour), event("page_view", bought - 720 * hour + hour // 60), event("page_view", bought)]
    events = spark.createDataFrame([event("purchase_complete", bought), *views], WEB_EVENTS)
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        assert stream_paths.purchase_path_pairs(events).count() == 2
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_live_sessions_in_batches(spark, sf001, scratch):
    """Days arrive newest first and one file at a time; logged batches are put together half-way."""
    inbox, root = os.path.join(scratch, "inbox"), os.path.join(scratch, "sessions")
    os.makedirs(inbox)
    staged = _split_export(spark, sf001, scratch)
    for i, path in enumerate(reversed(staged)):
        _publish(path, inbox, i)
        sessions.start_live_sessions(stream_sources.event_stream(spark, inbox), root, ALL).awaitTermination()
        if i == 1:
            before = _rows(sessions.live_sessions_result(spark, root))
            sessions.compact_sessions(spark, root)
            assert _rows(sessions.live_sessions_result(spark, root)) == before
    found = sessions.live_sessions_result(spark, root)
    assert found.columns[-1] == "closed"
    _, expected = duckdb_rows(sf001, catalog.sql_statements()["live_sessions"])
    assert _rows(found) == normalized(expected)
    sessions.start_live_sessions(stream_sources.event_stream(spark, inbox), root, ALL).awaitTermination()
    assert _rows(sessions.live_sessions_result(spark, root)) == normalized(expected)
