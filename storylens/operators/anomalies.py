"""Hours in which a section's traffic leaves its usual level."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storylens.config import REPORT_TZ
from storylens.functions import clean_section, local_datetime, param_string
from storylens.operators.traffic import production_views


def median(values: Column) -> Column:
    """The median of an array without NULLs; of an even number, the mean of the middle two."""
    ordered, n = F.array_sort(values), F.size(values)
    middle = [F.get(ordered, F.floor((n - i) / 2).cast("int")) for i in (1, 0)]
    return (middle[0] + middle[1]) / 2


def traffic_anomalies(events: DataFrame, weeks: int = 8, least: int = 4, factor: float = 5.0, tz: str = REPORT_TZ) -> DataFrame:
    """Section, local date and hour whose story views are far from the same hour of earlier weeks.

    The usual level is the median of up to ``weeks`` earlier weeks and the spread the
    median distance from it, so one odd week does not hide the next.  An hour is
    reported if it is off by more than ``factor`` spreads (of one view at least);
    one with fewer than ``least`` earlier values, or that the clock skips, is not
    judged.  Hours without views count 0, which finds outages.

    Views are first reduced to one row per section and hour.
    """
    at = local_datetime("event_timestamp", tz)
    hourly = production_views(events).where(param_string("page_level") == "story").groupBy(
        clean_section(param_string("page_section")).alias("page_section"), at.cast("date").alias("local_date"), F.hour(at).alias("hour")
    ).agg(F.count("*").alias("views"))
    dates = [r[0] for r in hourly.select("local_date").distinct().orderBy("local_date").collect()]  # a row a day
    calendar = [dates[0] + dt.timedelta(days=i) for i in range((dates[-1] - dates[0]).days + 1)] if dates else []
    known = F.col("local_date").isin(dates)
    grid = hourly.select("page_section", "hour").distinct().withColumn("local_date", F.explode(F.array(*map(F.lit, calendar)).cast("array<date>")))
    same = (F.col("s").eqNullSafe(F.col("page_section"))) & (F.col("h") == F.col("hour")) & (F.col("d") == F.col("local_date"))
    counts = grid.join(hourly.toDF("s", "d", "h", "views"), same, "left")
    counts = counts.select("page_section", "local_date", "hour", F.when(known, F.coalesce("views", F.lit(0))).alias("views"))
    daily = Window.partitionBy("page_section", "hour").orderBy("local_date")  # a row a day of the calendar
    before = F.array_compact(F.array(*[F.lag("views", 7 * week).over(daily) for week in range(1, weeks + 1)]))
    compared = counts.withColumn("before", before).where("views is not null")
    usual = compared.where(F.size("before") >= least).withColumn("usual", median(F.col("before")))
    spread = usual.withColumn("spread", median(F.transform("before", lambda n: F.abs(n - F.col("usual")))))
    clock = F.timestamp_add("HOUR", F.col("hour"), F.col("local_date").cast("timestamp_ntz"))
    back = F.convert_timezone(F.lit("UTC"), F.lit(tz), F.convert_timezone(F.lit(tz), F.lit("UTC"), clock))
    odd = spread.where((F.abs(F.col("views") - F.col("usual")) > factor * F.greatest(F.col("spread"), F.lit(1.0))) & (back == clock))
    return odd.select("page_section", "local_date", "hour", "views", "usual", "spread")
