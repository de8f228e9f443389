"""Builds small event tables for tests.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession

from storylens.schemas import WEB_EVENTS

CHICAGO = ZoneInfo("America/Chicago")
INT_KEYS = {"article_id", "ga_session_id", "dti_id"}


def micros(local: dt.datetime) -> int:
    """Epoch microseconds of a Chicago wall-clock time."""
    return int(local.replace(tzinfo=CHICAGO).timestamp() * 1_000_000)


def params(values: dict) -> list:
    out = []
    for key, value in values.items():
        if value is None:
            continue
        if key in INT_KEYS:
            out.append((key, (None, int(value))))
        else:
            out.append((key, (str(value), None)))
    return out


def event(day: dt.date, name: str, user: str | None, ts: int, values: dict) -> tuple:
    return (
        day,
        day.strftime("%Y%m%d"),
        ts,
        name,
        user,
        params(values),
        1,
        ("desktop", "Linux", "Firefox"),
        ("(direct)", "(none)"),
    )


def frame(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, WEB_EVENTS)
