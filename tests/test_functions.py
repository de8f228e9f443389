"""Edge values of the column rules."""

from __future__ import annotations

import datetime as dt


from storylens.functions import (
    canonical_url,
    days_before,
    host_only_url,
    is_all_digits,
    param_int,
    param_string,
    parse_long_date,
    publish_hour,
    publish_weekday,
    strip_query_string,
)
from storylens.schemas import EVENT_PARAMS


def _one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"c {dtype}")


def test_param_lookup(spark):
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField("event_params", EVENT_PARAMS)])
    rows = [
        (None,),
        ([],),
        ([("x", ("a", None))],),
        ([("article_id", ("12", None))],),
        ([("article_id", (None, 5)), ("article_id", (None, 6))],),
        ([(None, ("n", None)), ("page_name", ("Headline", None))],),
    ]
    got = spark.createDataFrame(rows, schema).select(
        param_int("article_id").alias("a"), param_string("article_id").alias("s"), param_string("page_name").alias("p")
    ).collect()
    assert [r["a"] for r in got] == [None, None, None, None, 5, None]
    assert [r["s"] for r in got] == [None, None, None, "12", None, None]
    assert got[5]["p"] == "Headline"


def test_all_digit_ids(spark):
    got = _one_col(spark, ["12", "007", "-5", "1a", "", None, "12\n"]).select(is_all_digits("c")).collect()
    assert [r[0] for r in got] == [True, True, False, False, False, None, False]


def test_query_string_and_urls(spark):
    got = _one_col(spark, ["a#b?c", "?a", "", None]).select(strip_query_string("c")).collect()
    assert [r[0] for r in got] == ["a#b", None, None, None]
    urls = _one_col(spark, ["https://m.x.example/a-team.html?q=1", "https://M.x.example/b", "https://www.x.example/c"])
    got = urls.select(canonical_url("c").alias("canon"), host_only_url("c").alias("host")).collect()
    assert got[0]["canon"] == "https://www.x.example/a-teawww.html"
    assert got[0]["host"] == "https://www.x.example/a-team.html"
    assert got[1]["canon"] == "https://M.x.example/b"
    assert got[1]["host"] == "https://www.x.example/b"
    assert got[2]["host"] == got[2]["canon"] == "https://www.x.example/c"


def test_publish_hour(spark):
    got = _one_col(spark, ["12 am", "12 pm", "11 pm", "1 PM", "01 pm", "noon", None, "7 am"]).select(publish_hour("c"))
    assert [r[0] for r in got.collect()] == [0, 12, 23, None, None, None, None, 7]


def test_long_dates(spark):
    texts = ["JANUARY 05, 2024", "jan 5, 2024", "january 5,2024", "february 30, 2024", "invalid date",
             "March 3, 2026\n", "Sept 3, 2026", "2026-03-03 10:41", None, "no publish date"]
    got = _one_col(spark, texts).select(parse_long_date("c").alias("d"), publish_weekday("c").alias("w")).collect()
    d = [r["d"] for r in got]
    assert d[:3] == [dt.date(2024, 1, 5)] * 3
    assert d[3:] == [None] * 7
    w = [r["w"] for r in got]
    assert w[0] == "Friday" and w[4] == "invalid date" and w[9] == "no publish date" and w[3] is None


def test_days_before_ignores_session_time_zone(spark):
    # View 2024-03-09 18:00 UTC, purchase 2024-03-10 17:00 UTC: 23 hours.
    v = int(dt.datetime(2024, 3, 9, 18, tzinfo=dt.timezone.utc).timestamp() * 1e6)
    p = int(dt.datetime(2024, 3, 10, 17, tzinfo=dt.timezone.utc).timestamp() * 1e6)
    df = spark.createDataFrame([(v, p), (p - 86_400_000_000, p), (p - 86_400_000_001, p)], "v long, p long")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for tz in ("UTC", "America/Chicago", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            assert [r[0] for r in df.select(days_before("v", "p")).collect()] == [0, -1, -1]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_epoch_units_and_run_dates(spark):
    from storylens.functions import epoch_to_timestamp
    from storylens.plans.jobs import run_date_at

    df = spark.createDataFrame([(1_700_000_000_123_456, 1_700_000_000_123)], "us long, ms long")
    r = df.select(epoch_to_timestamp("us").alias("a"), epoch_to_timestamp("ms", "millis").alias("b")).first()
    assert r["a"] == dt.datetime(2023, 11, 14, 22, 13, 20, 123456)
    assert r["b"] == dt.datetime(2023, 11, 14, 22, 13, 20, 123000)
    # 03:00 UTC on 10 March is still 9 March in Chicago.
    assert run_date_at(dt.datetime(2026, 3, 10, 3, 0, tzinfo=dt.timezone.utc)) == dt.date(2026, 3, 9)


def test_strict_modes_raise(spark):
    import pytest
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField("event_params", EVENT_PARAMS)])
    twice = spark.createDataFrame([([("article_id", (None, 5)), ("article_id", (None, 6))],)], schema)
    assert twice.select(param_int("article_id")).first()[0] == 5
    with pytest.raises(Exception, match="more than once"):
        twice.select(param_int("article_id", strict=True)).collect()
    bad = _one_col(spark, ["february 30, 2024"])
    assert bad.select(parse_long_date("c")).first()[0] is None
    with pytest.raises(Exception, match="unparseable date"):
        bad.select(parse_long_date("c", strict=True)).collect()
