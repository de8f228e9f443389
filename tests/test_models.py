"""Model queries checked against brute force, exact cases and held-out data.

Rows built here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import itertools
from math import factorial

import pytest
from pyspark.sql import functions as F

from storylens import catalog
from storylens.operators import credit_models, forecast
from storylens.sources import tables
from tests.events_builder import event, frame, micros

D = dt.date(2024, 2, 1)
PATH_SCHEMA = ("purchase_date string, days_before_purchase long, article_id string, section string, "
               "page_level string, user_id string")


def _brute_shapley(paths_sections):
    players = sorted({s for p in paths_sections for s in p})

    def v(coalition):
        return sum(1 for p in paths_sections if set(p) <= set(coalition))

    n = len(players)
    out = {}
    for i in players:
        others = [p for p in players if p != i]
        total = 0.0
        for r in range(len(others) + 1):
            for s in itertools.combinations(others, r):
                weight = factorial(len(s)) * factorial(n - len(s) - 1) / factorial(n)
                total += weight * (v(s + (i,)) - v(s))
        out[i] = total
    return out


def test_shapley_matches_coalition_enumeration(spark):
    rows = [
        ("2024-01-30", 0, "1", "channel=news", "story", "a"),
        ("2024-01-30", -1, "2", "channel=sports", "story", "a"),
        ("2024-01-30", -2, "3", "channel=opinion", "story", "a"),
        ("2024-01-29", 0, "1", "channel=news", "story", "b"),
        ("2024-01-29", 0, "4", "channel=news", "story", "b"),
        ("2024-01-28", 0, "5", "channel=sports", "story", "c"),
        ("2024-01-28", -3, "6", "channel=local", "story", "c"),
        ("2024-01-20", 0, "7", "channel=local", "story", "d"),
    ]
    paths = spark.createDataFrame(rows, PATH_SCHEMA)
    events = frame(spark, [])
    got = {r["page_section"]: r["credit"] for r in credit_models.shapley_section_credit(paths, events, D).collect()}
    by_day = {}
    for day, _, _, section, _, user in rows:
        by_day.setdefault((day, user), set()).add(section.replace("channel=", ""))
    want = _brute_shapley([tuple(sorted(s)) for s in by_day.values()])
    assert set(got) == set(want)
    for k in want:
        assert got[k] == pytest.approx(want[k])
    assert sum(got.values()) == pytest.approx(len(by_day))


def _walked(moves, removed=None, steps=2000):
    """The chance to buy, by following the chain step by step."""
    out = {}
    for source, _, n in moves:
        out[source] = out.get(source, 0) + n
    at, bought = {credit_models.START: 1.0}, 0.0
    for _ in range(steps):
        onward = {}
        for source, target, n in moves:
            share = at.get(source, 0.0) * n / out[source]
            if target == credit_models.BOUGHT:
                bought += share
            elif target not in (credit_models.LEFT, removed):
                onward[target] = onward.get(target, 0.0) + share
        at = onward
    return bought


def test_removal_effects_match_walking_the_chain():
    start, bought, left = credit_models.START, credit_models.BOUGHT, credit_models.LEFT
    moves = [
        (start, "news", 6), (start, "sports", 4), ("news", "sports", 3), ("news", bought, 2), ("news", left, 5),
        ("sports", "news", 4), ("sports", "sports", 2), ("sports", bought, 1), ("sports", "food", 2), ("food", left, 2),
    ]
    effects = credit_models.removal_effects(moves)
    for section in ("news", "sports", "food"):
        assert effects[section] == pytest.approx(1 - _walked(moves, section) / _walked(moves))
    assert effects["food"] == pytest.approx(0.0)
    assert credit_models.removal_effects([(start, "news", 1), ("news", left, 1)]) == {"news": 0.0}


def test_section_moves_follow_reading_days(spark):
    rows = [("a", 1, "news", 2), ("a", 1, "sports", 1), ("a", 3, "sports", 1), ("a", 4, "sports", 5), ("b", 2, "news", 1)]
    reads = spark.createDataFrame(rows, "reader string, day int, section string, views int")
    got = {(r["source"], r["target"]): r["moves"] for r in credit_models.section_moves(reads, ["reader"], "end").collect()}
    assert got == {
        (credit_models.START, "news"): 2, ("news", "sports"): 1, ("sports", "sports"): 1, ("sports", "end"): 1, ("news", "end"): 1,
    }


def test_markov_credit_splits_conversions_and_heeds_nonbuyers(spark, sf001):
    rows = catalog.markov_path_attribution(spark, sf001).collect()
    d = catalog.default_report_date(spark, sf001)
    paths = tables.path_loads(spark, sf001)
    conversions = credit_models.buyer_paths_in_window(paths, d).select("purchase_date", "user_id").distinct().count()
    assert sum(r["credit"] for r in rows) == pytest.approx(conversions)
    assert all(0.0 <= r["removal_effect"] <= 1.0 + 1e-9 for r in rows)
    alone = credit_models.markov_removal_effects(paths, frame(spark, []), d).collect()
    assert {r["article_id"]: r["credit"] for r in alone} != pytest.approx({r["article_id"]: r["credit"] for r in rows})


def _viewed(article, days_ago, views):
    day = D - dt.timedelta(days=days_ago)
    ts = micros(dt.datetime.combine(day, dt.time(9)))
    params = {"article_id": article, "full_url": "https://www.example.com/a"}
    return [event(day, "page_view", f"u{j}", ts, params) for j in range(views)]


def test_forecast_of_steady_and_short_lived_stories(spark):
    steady = [e for ago in range(1, 50) for e in _viewed(1, ago, 3)]
    got = forecast.story_traffic_forecast(frame(spark, steady), D).orderBy("forecast_date").collect()
    assert [r["forecast_date"] for r in got] == [D + dt.timedelta(days=h) for h in range(7)]
    assert all(r["forecast_views"] == pytest.approx(3.0) for r in got)
    # Stories that were each read on one day only: none is expected to be read again.
    brief = [e for ago in range(1, 50, 3) for e in _viewed(ago, ago, 3)]
    got = forecast.story_traffic_forecast(frame(spark, brief), D).collect()
    assert {r["article_id"] for r in got} == {1, 4, 7, 10, 13}
    assert all(r["forecast_views"] == 0.0 for r in got)


def test_forecast_beats_zero_and_last_week_on_ten_held_out_weeks(spark):
    import os

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    ev = tables.web_events(spark, folder)
    d = catalog.default_report_date(spark, folder)
    total = [0.0, 0.0, 0.0]
    for week in range(1, 11):
        cut = d - dt.timedelta(days=7 * week)
        pred = forecast.story_traffic_forecast(ev, cut).groupBy("article_id").agg(F.sum("forecast_views").alias("f"))
        actual = forecast.daily_views(ev, cut + dt.timedelta(days=7), 7).groupBy("article_id").agg(F.sum("views").alias("a"))
        before = forecast.daily_views(ev, cut, 7).groupBy("article_id").agg(F.sum("views").alias("b"))
        j = pred.join(actual, "article_id", "left").join(before, "article_id", "left").na.fill(0)
        errors = j.agg(F.sum(F.abs(F.col("f") - F.col("a"))), F.sum("a"), F.sum(F.abs(F.col("b") - F.col("a")))).first()
        total = [t + e for t, e in zip(total, errors)]
    assert total[0] < min(total[1:])
