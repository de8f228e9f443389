"""Session transitions cut into time chunks equal a direct per-session pass."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from storylens import catalog
from storylens.functions import param_int
from storylens.operators import traffic
from storylens.operators.events import day_window
from storylens.sources import tables
from tests.compare import normalized


def _direct(events, run_date):
    rows = traffic.production_views(events, *day_window(run_date, 30)).select(
        "user_pseudo_id",
        param_int("ga_session_id").alias("s"),
        "event_timestamp",
        param_int("article_id").alias("a"),
    ).where("user_pseudo_id IS NOT NULL AND s IS NOT NULL AND a IS NOT NULL")
    w = Window.partitionBy("user_pseudo_id", "s").orderBy("event_timestamp", "a")
    pairs = rows.select("user_pseudo_id", "s", F.col("a").alias("f"), F.lead("a").over(w).alias("t"))
    pairs = pairs.where("t IS NOT NULL AND t <> f")
    return pairs.groupBy("f", "t").agg(F.count(F.lit(1)), F.countDistinct("user_pseudo_id", "s"))


def test_chunked_transitions_equal_direct(spark, sf001):
    ev = tables.web_events(spark, sf001)
    d = catalog.default_report_date(spark, sf001)
    want = normalized(_direct(ev, d).collect())
    for chunk in (60_000_000, 3_600_000_000):
        got = traffic.story_next_article(ev, d, chunk_us=chunk)
        assert normalized(got.collect()) == want
