"""The export load and the write-log checks."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from storylens.operators import readiness
from storylens.schemas import TABLE_VERSIONS
from storylens.sources import export_load, tables


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_export_load_quarantines_and_reloads_unchanged(spark, odd, scratch):
    src = tables.table_path(odd, "web_events")
    table, quarantine = os.path.join(scratch, "events"), os.path.join(scratch, "quarantine")
    export_load.load_export(spark, src, table, quarantine)
    loaded = spark.read.parquet(table)
    first = _rows(loaded.select(*tables.web_events(spark, odd).columns))
    export = tables.web_events(spark, odd)
    valid = export_load.valid_rows(export)
    assert loaded.count() == valid.count()
    bad = spark.read.parquet(quarantine)
    assert bad.count() == export.count() - valid.count()
    assert bad.where(F.col("reason").isNull()).count() == 0
    export_load.load_export(spark, src, table, os.path.join(scratch, "quarantine2"))
    assert _rows(spark.read.parquet(table).select(*tables.web_events(spark, odd).columns)) == first


def test_export_load_rejects_other_types(spark, scratch):
    # A made-up export whose event_timestamp is text instead of a number.
    path = os.path.join(scratch, "bad_export")
    spark.createDataFrame([("2026-01-01", "20260101", "123")], "event_day string, event_date string, event_timestamp string").write.parquet(path)
    with pytest.raises(export_load.SchemaMismatch):
        export_load.read_export(spark, path)


def test_export_load_checks_every_file(spark, odd, scratch):
    path = os.path.join(scratch, "export")
    export = tables.web_events(spark, odd).limit(20)
    export.write.parquet(path)
    export_load.check_export_schema(spark, path)
    export.drop("event_bundle_sequence_id").write.mode("append").parquet(path)
    with pytest.raises(export_load.SchemaMismatch, match="missing column event_bundle_sequence_id"):
        export_load.check_export_schema(spark, path)


def test_loads_keep_each_others_rejected_rows(spark, odd, scratch):
    table, aside = os.path.join(scratch, "events"), os.path.join(scratch, "aside")
    export = tables.web_events(spark, odd).limit(20)
    for load, rows in (("first", 3), ("second", 2), ("second", 2)):
        path = os.path.join(scratch, f"{load}-{rows}")
        export.limit(rows).withColumn("event_day", F.lit(None).cast("date")).write.mode("overwrite").parquet(path)
        export_load.load_export(spark, path, table, aside, load)
    assert {(r["load"], r["count"]) for r in spark.read.parquet(aside).groupBy("load").count().collect()} == {("first", 3), ("second", 2)}


def test_freshness_puts_evening_writes_on_the_local_day(spark):
    utc = dt.timezone.utc

    def ms(t):
        return int(t.timestamp() * 1000)

    rows = [
        # 03:30 UTC on 10 March is 21:30 on 9 March in Chicago (CST).
        ("story_report_30d", "reporting", dt.datetime(2026, 3, 10, 3, 30, tzinfo=utc), ms(dt.datetime(2026, 3, 10, 3, 30, tzinfo=utc)), 5),
        ("story_report_30d", "reporting", dt.datetime(2026, 3, 1, 12, tzinfo=utc), ms(dt.datetime(2026, 3, 9, 15, tzinfo=utc)), 5),
        ("story_report_30d", "reporting", dt.datetime(2026, 3, 1, 12, tzinfo=utc), ms(dt.datetime(2026, 3, 10, 15, tzinfo=utc)), 5),
    ]
    df = spark.createDataFrame(rows, TABLE_VERSIONS)
    got = {r["day"]: r for r in readiness.snapshot_freshness(df).collect()}
    assert sorted(got) == [dt.date(2026, 3, 9), dt.date(2026, 3, 10)]
    assert got[dt.date(2026, 3, 9)]["writes"] == 2 and got[dt.date(2026, 3, 9)]["created"] is True
    assert got[dt.date(2026, 3, 10)]["writes"] == 1 and got[dt.date(2026, 3, 10)]["created"] is False
