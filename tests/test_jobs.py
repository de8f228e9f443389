"""The writing jobs: guards, reruns and restartable backfills."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from storylens import catalog
from storylens.operators import attribution, history
from storylens.plans import backfill, jobs
from storylens.plans.jobs import Warehouse
from storylens.sources import tables
from tests.events_builder import event, frame, micros


def _wh(folder, scratch):
    return Warehouse(events_path=tables.table_path(folder, "web_events"), root=os.path.join(scratch, "wh"))


def _last_day(spark, folder):
    return tables.latest_value(tables.web_events(spark, folder), "event_day")


def test_daily_run_is_idempotent(spark, sf001, scratch):
    wh = _wh(sf001, scratch)
    d = _last_day(spark, sf001) + dt.timedelta(days=1)
    first = jobs.daily_run(spark, wh, d)
    assert [r.ran for r in first[:5]] == [True] * 5
    assert first[5].ran  # purchase paths loaded
    report = spark.read.parquet(wh.path("story_report_30d"))
    assert report.count() == first[1].rows
    before = sorted(map(tuple, jobs.paths_table(spark, wh).collect()))
    second = jobs.daily_run(spark, wh, d)
    assert not any(r.ran for r in second[:5])
    assert {r.reason for r in second[:5]} == {"already written today"}
    # A day whose load found no pairs holds no rows, so its guard lets it run
    # again; either way the rerun changes nothing.
    assert second[5].reason == "day already loaded" or first[5].rows == 0
    assert sorted(map(tuple, jobs.paths_table(spark, wh).collect())) == before


def test_daily_run_loads_a_day_with_paths(spark, sf001, scratch):
    wh = _wh(sf001, scratch)
    ev = tables.web_events(spark, sf001)
    lo, hi = ev.agg(F.min("event_day"), F.max("event_day")).first()
    busiest = (
        attribution.purchase_paths_for_days(ev, lo, hi)
        .groupBy("purchase_date")
        .count()
        .orderBy(F.desc("count"), "purchase_date")
        .first()["purchase_date"]
    )
    d = dt.date.fromisoformat(busiest) + dt.timedelta(days=1)
    result = {r.table: r for r in jobs.daily_run(spark, wh, d)}
    assert result["purchase_paths"].ran and result["purchase_paths"].rows > 0
    assert result["enriched_paths"].ran
    assert result["running_totals"].ran
    again = {r.table: r for r in jobs.daily_run(spark, wh, d)}
    assert again["purchase_paths"].reason == "day already loaded"
    assert again["enriched_paths"].reason == "day already enriched"
    assert again["running_totals"].reason == "already merged"


def test_guard_without_events_writes_nothing(spark, sf001, scratch):
    wh = _wh(sf001, scratch)
    r = jobs.run_purchase_paths(spark, wh, dt.date(2020, 1, 2))
    assert not r.ran and r.reason == "no events for yesterday"
    assert not os.path.exists(wh.path("purchase_paths"))


def test_paths_backfill_resumes_and_never_loads_twice(spark, sf001, scratch):
    wh = _wh(sf001, scratch)
    last = _last_day(spark, sf001) + dt.timedelta(days=1)
    first = last - dt.timedelta(days=9)
    # A run stopped after its first days ...
    backfill.paths_backfill(spark, wh, first, first + dt.timedelta(days=3), days_per_job=2)
    # ... then rerun over the whole range, twice.
    resumed = backfill.paths_backfill(spark, wh, first, last, days_per_job=3)
    again = backfill.paths_backfill(spark, wh, first, last)
    # Days whose load found no pairs hold no rows and are simply tried again;
    # every day that has rows is loaded exactly once.
    assert len(resumed) >= 6
    stored = jobs.paths_table(spark, wh)
    ev = tables.web_events(spark, sf001)
    expected = attribution.purchase_paths_for_days(ev, first - dt.timedelta(days=1), last - dt.timedelta(days=1))
    cols = list(attribution.PATH_COLUMNS)
    assert sorted(map(tuple, stored.select(*cols).collect()), key=repr) == sorted(
        map(tuple, expected.select(*cols).collect()), key=repr
    )
    assert stored.count() > 0


def test_enrichment_backfill_matches_daily_enrichment(spark, sf001, scratch):
    paths = tables.path_loads(spark, sf001)
    ev = tables.web_events(spark, sf001)
    days = [dt.date(2026, 3, 24), dt.date(2026, 3, 26), dt.date(2026, 3, 27)]
    from storylens.operators import stories

    daily = None
    for day in days:
        one = attribution.enrich_paths(
            attribution.paths_of_day(paths, day), stories.story_report_ytd(ev, day + dt.timedelta(days=1), ordered=False)
        )
        daily = one if daily is None else daily.unionByName(one)
    wanted = paths.where(F.col("purchase_date").isin([d.isoformat() for d in days]))
    batch = history.enrich_paths_batch(ev, wanted)
    assert sorted(map(tuple, batch.collect()), key=repr) == sorted(map(tuple, daily.collect()), key=repr)
    assert batch.count() > 0


def test_totals_replay_matches_day_by_day_merges(spark, sf001):
    ev = tables.web_events(spark, sf001)
    paths = tables.path_loads(spark, sf001)
    snaps = tables.path_totals(spark, sf001)
    start_day = dt.date(2026, 3, 21)
    start = snaps.where(F.col("as_of_date") == F.lit(start_day)).drop("as_of_date")
    days = [dt.date(2026, 3, 22), dt.date(2026, 3, 23), dt.date(2026, 3, 24), dt.date(2026, 3, 25)]
    from storylens.operators import stories

    state = start
    for day in days:
        s = stories.story_report_yesterday(ev, day + dt.timedelta(days=1), ordered=False)
        delta = attribution.story_delta(s, attribution.paths_of_day(paths, day))
        state = attribution.merge_running_totals(state, delta, day).drop("as_of_date")
        state = spark.createDataFrame(state.collect(), state.schema)  # keep the test's plan small
    day_frame = spark.createDataFrame([(d,) for d in days], "day date")
    replayed = history.replay_totals(start, history.daily_story_deltas(ev, paths, day_frame), days[-1])
    assert sorted(map(tuple, replayed.drop("as_of_date").collect()), key=repr) == sorted(
        map(tuple, state.collect()), key=repr
    )


def test_totals_replay_job_writes_each_day_and_resumes(spark, sf001, scratch):
    wh = _wh(sf001, scratch)
    jobs.seed_from(
        spark,
        wh,
        tables.path_loads(spark, sf001),
        tables.enriched_loads(spark, sf001),
        tables.path_totals(spark, sf001).where(F.col("as_of_date") == F.lit(dt.date(2026, 3, 21))),
    )
    done = backfill.totals_replay(spark, wh, dt.date(2026, 3, 23))
    assert [r.ran for r in done] == [True, True]
    more = backfill.totals_replay(spark, wh, dt.date(2026, 3, 25))
    assert [r.day for r in more] == [dt.date(2026, 3, 25), dt.date(2026, 3, 26)]
    snaps = sorted(r[0] for r in jobs.totals_table(spark, wh).select("as_of_date").distinct().collect())
    assert snaps == [dt.date(2026, 3, 21) + dt.timedelta(days=i) for i in range(5)]
    assert backfill.totals_replay(spark, wh, dt.date(2026, 3, 25)) == []


def test_totals_replay_from_a_chosen_snapshot(spark, sf001, scratch):
    from storylens import catalog

    wh = _wh(sf001, scratch)
    totals = tables.path_totals(spark, sf001)
    jobs.seed_from(spark, wh, tables.path_loads(spark, sf001), tables.enriched_loads(spark, sf001), totals)
    stored = totals.count()
    start, end = dt.date(2026, 3, 21), dt.date(2026, 3, 24)
    assert totals.where(F.col("as_of_date") > F.lit(end)).count() > 0
    # Stopped after two days, then finished.
    assert len(backfill.totals_replay(spark, wh, dt.date(2026, 3, 23), start)) == 2
    assert [r.day for r in backfill.totals_replay(spark, wh, end, start)] == [dt.date(2026, 3, 25)]
    assert backfill.totals_replay(spark, wh, end, start) == []
    rebuilt = jobs.totals_table(spark, wh, backfill.replay_table(start)).where(F.col("as_of_date") == F.lit(end))
    want = catalog.totals_replay(spark, sf001, start, end).select(*rebuilt.columns)
    assert sorted(map(tuple, rebuilt.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)
    assert jobs.totals_table(spark, wh).count() == stored


def test_enrichment_and_merge_read_the_reports_of_their_run(spark, sf001, scratch):
    run_date = dt.date(2026, 3, 25)
    results = []
    for name in ("stored", "computed"):
        wh = _wh(sf001, os.path.join(scratch, name))
        jobs.seed_from(
            spark,
            wh,
            tables.path_loads(spark, sf001).where(F.col("purchase_date") == "2026-03-24"),
            tables.enriched_loads(spark, sf001).limit(0),
            tables.path_totals(spark, sf001).where(F.col("as_of_date") == F.lit(dt.date(2026, 3, 21))),
        )
        if name == "stored":
            jobs.run_story_reports(spark, wh, run_date)
            assert jobs.stored_report(spark, wh, "story_report_ytd", run_date) is not None
            # Without events, only the stored reports can serve.
            wh = Warehouse(events_path=os.path.join(scratch, "none"), root=wh.root)
        assert jobs.run_enrichment(spark, wh, run_date).rows > 0
        assert jobs.merge_day(spark, wh, run_date).ran
        results.append(
            [sorted(map(tuple, t(spark, wh).collect()), key=repr) for t in (jobs.enriched_table, jobs.totals_table)]
        )
    assert results[0] == results[1]


def test_enrichment_coverage_matches_daily_reports(spark, sf001):
    from storylens.operators import stories

    ev = tables.web_events(spark, sf001)
    paths = tables.path_loads(spark, sf001)
    days = ["2026-03-24", "2026-03-27"]
    got = {
        r["purchase_date"]: r.asDict()
        for r in history.enrichment_coverage(ev, paths.where(F.col("purchase_date").isin(days))).collect()
    }
    for day in days:
        d = dt.date.fromisoformat(day)
        report = stories.story_report_ytd(ev, d + dt.timedelta(days=1), ordered=False).where("article_id IS NOT NULL")
        meta = {str(r["article_id"]): r for r in report.collect()}
        counts = dict(rows=0, enriched_rows=0, no_story_rows=0, no_headline_rows=0, bad_date_rows=0)
        for row in paths.where(F.col("purchase_date") == day).collect():
            counts["rows"] += 1
            m = meta.get(row["article_id"])
            if m is None:
                counts["no_story_rows"] += 1
            elif m["page_name"] is None:
                counts["no_headline_rows"] += 1
            elif m["publish_date"] is None or ":" in m["publish_date"] or m["publish_date"] == "invalid date":
                counts["bad_date_rows"] += 1
            else:
                counts["enriched_rows"] += 1
        assert {k: got[day][k] for k in counts} == counts


def test_rebuilt_totals_equal_the_day_by_day_rebuild(spark, scratch):
    page = {"page_level": "story", "subsection": "c7=local", "publish_date": "February 1, 2024", "full_url": "https://www.example.com/a"}
    rows = []
    for day, buyers, headline in ((14, ["u", "v"], "Old"), (15, [], "Skipped"), (16, ["u"], "New")):
        for user in ("u", "v", "w"):
            for hour, story in ((9, 1), (10, day), (11, None)):
                values = page | {"article_id": story, "page_name": headline, "ga_session_id": day}
                rows.append(event(dt.date(2024, 2, day), "page_view", user, micros(dt.datetime(2024, 2, day, hour)), values))
        rows += [event(dt.date(2024, 2, day), "purchase_complete", user, micros(dt.datetime(2024, 2, day, 12)), {}) for user in buyers]
    frame(spark, rows).write.parquet(tables.table_path(scratch, "web_events"))
    rebuilt = catalog.attribution_rebuild(spark, scratch)
    got = sorted((r["article_id"] or "", r["page_name"] or "", r["sessions"], r["paths"]) for r in rebuilt.collect())
    # Story 15 was read on the day without purchases only, by a later buyer.
    assert got == [("", "New", 0, 0), ("", "Old", 0, 0), ("1", "Old", 6, 3), ("14", "Old", 3, 3), ("15", "", 0, 1), ("16", "New", 3, 1)]
    wh = _wh(scratch, scratch)
    assert all(s.ran for s in backfill.attribution_rebuild(spark, wh))
    newest = jobs.totals_table(spark, wh).where("as_of_date = '2024-02-16'").select(*rebuilt.columns)
    assert sorted(map(repr, rebuilt.collect())) == sorted(map(repr, newest.collect()))
    assert not any(s.table == "running_totals" and s.ran for s in backfill.attribution_rebuild(spark, wh))


def test_late_paths_are_added_once(spark, scratch):
    day = dt.date(2024, 2, 14)
    bought = micros(dt.datetime(2024, 2, 14, 12))
    early = event(day, "page_view", "u", bought - 5_000_000, {"article_id": 1})
    late = event(day + dt.timedelta(days=2), "page_view", "u", bought - 5_000_000, {"article_id": 1})
    later = event(day + dt.timedelta(days=2), "page_view", "u", bought + 1, {"article_id": 2})
    path = os.path.join(scratch, "events")
    frame(spark, [early, event(day, "purchase_complete", "u", bought, {})]).write.parquet(path)
    wh = Warehouse(events_path=path, root=os.path.join(scratch, "wh"))
    assert jobs.run_purchase_paths(spark, wh, day + dt.timedelta(days=1)).rows == 1
    assert backfill.late_path_repair(spark, wh) == []
    frame(spark, [late, late, later]).write.mode("append").parquet(path)
    for _ in range(2):
        assert [s.rows for s in backfill.late_path_repair(spark, wh)] == [2]
        assert [r["article_id"] for r in jobs.paths_table(spark, wh).collect()] == ["1"] * 3
