"""Audience sketches, discovery orders and anomalies on rows made up for the test."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from storylens import catalog
from storylens.operators import anomalies, audiences, subscribing
from storylens.sources import tables
from tests.events_builder import event, frame, micros

DAY = dt.date(2026, 1, 5)
PAGE = {"full_url": "https://www.news.example/a", "page_level": "story"}


def _view(day, user, hour=9, **values):
    at = micros(dt.datetime.combine(day, dt.time(hour)))
    return event(day, "page_view", user, at, PAGE | values)


def test_overlap_stays_within_its_error(spark, monkeypatch):
    """Sketches far smaller than the audiences; every estimate within 5 % of all readers of either section."""
    monkeypatch.setattr(audiences, "SKETCH_SIZE", 13)
    users = spark.range(120_000).select(
        F.lit(DAY).alias("event_day"), F.explode(F.split(F.when(F.col("id") % 6 == 0, "a,b").when(F.col("id") % 2 == 0, "a").otherwise("b"), ",")).alias("page_section"),
        F.col("id").cast("string").alias("user_pseudo_id"),
    )
    stored = users.groupBy("event_day", "page_section").agg(F.theta_sketch_agg("user_pseudo_id", 13).alias("readers"))
    assert stored.agg(F.max(F.length("readers"))).first()[0] < 140_000
    row = audiences.audience_overlap(stored, DAY, DAY).first()
    for found, exact in zip(row[2:], (60_000, 80_000, 20_000)):
        assert abs(found - exact) <= 0.05 * 120_000


def test_a_new_day_leaves_other_summaries_alone(spark, scratch):
    path = os.path.join(scratch, "summaries")
    events = frame(spark, [_view(DAY + dt.timedelta(days=i), f"u{i % 3}", page_section=s) for i in range(4) for s in ("a", "b")])
    audiences.store_daily_summaries(events, path, DAY, DAY + dt.timedelta(days=2))
    files = {os.path.join(folder, f): os.path.getmtime(os.path.join(folder, f)) for folder, _, names in os.walk(path) for f in names if f.endswith(".parquet")}
    audiences.store_daily_summaries(events, path, DAY + dt.timedelta(days=3), DAY + dt.timedelta(days=3))
    assert all(os.path.getmtime(f) == when for f, when in files.items())
    days = spark.read.parquet(path)
    assert days.select("event_day").distinct().count() == 4
    assert tuple(audiences.audience_overlap(days, DAY, DAY + dt.timedelta(days=3)).first()) == ("a", "b", 3, 3, 3)
    assert tuple(audiences.audience_overlap(days, DAY, DAY).first()) == ("a", "b", 1, 1, 1)


@pytest.mark.parametrize("support", [0.05, 0.3])
def test_patterns_equal_all_subsequences(spark, sf001, support):
    events = tables.web_events(spark, sf001)
    paths = [r.sections for r in subscribing.discovery_paths(events).collect()]
    counts = Counter(p for path in paths for n in range(1, len(path) + 1) for p in combinations(path, n))
    expected = {(p, n, n / len(paths)) for p, n in counts.items() if n >= max(2, support * len(paths))}
    assert {(tuple(r.sections), r.buyers, r.support) for r in subscribing.reading_patterns(events, support).collect()} == expected


def test_discovery_follows_first_views_before_the_first_purchase(spark):
    at = micros(dt.datetime(2026, 1, 10, 12))
    hour = 3_600_000_000
    seen = [("b", -5), ("a", -5), ("b", -4), ("c", -1), ("late", 0), ("old", -24 * 30 - 1)]
    rows = [event(DAY, "page_view", "u", at + h * hour, PAGE | {"page_section": f"channel={s}", "article_id": 1}) for s, h in seen]
    rows += [event(DAY, "purchase_complete", "u", at + n, {}) for n in (0, 5 * hour)]
    assert [r.sections for r in subscribing.discovery_paths(frame(spark, rows)).collect()] == [["a", "b", "c"]]
    assert subscribing.reading_patterns(frame(spark, rows[:2])).count() == 0


def test_an_outage_and_a_rush_are_found(spark):
    """Six weeks of ten views at nine; then none, then a hundred."""
    monday = dt.date(2026, 1, 5)
    rows = [_view(monday + dt.timedelta(weeks=w), f"u{i}", page_section="a") for w in range(8) for i in range({6: 0, 7: 100}.get(w, 10))]
    rows += [_view(monday + dt.timedelta(weeks=6), "u", hour=20, page_section="b")]
    found = [tuple(r) for r in anomalies.traffic_anomalies(frame(spark, rows)).orderBy("local_date").collect()]
    assert found == [("a", dt.date(2026, 2, 16), 9, 0, 10.0, 0.0), ("a", dt.date(2026, 2, 23), 9, 100, 10.0, 0.0)]
    assert anomalies.traffic_anomalies(frame(spark, [])).count() == 0


def test_queries_of_an_empty_export(spark, scratch):
    frame(spark, []).write.parquet(f"{scratch}/web_events.parquet")
    for name in ("exact_reach_any_window", "traffic_anomalies", "time_to_purchase_curve", "paywall_simulation", "campaign_attribution", "reading_patterns"):
        assert getattr(catalog, name)(spark, scratch).count() == 0, name
