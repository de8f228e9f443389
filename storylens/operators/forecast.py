"""Per-story traffic forecasts from recent daily page views.

For each story, the level is an exponentially weighted mean of its daily
production page views over the last ``history`` days (days without views
count as zero; weight ``smoothing ** age``, age 0 being the newest day).
Traffic fades after publication, so levels are too high as forecasts.  One
factor for the whole site corrects them: of a grid from 0 to 2, the factor
that would have given the least total absolute error over the last few
weeks.  Factor 0 is the forecast of no views at all, so the fit can't do
worse than that on the weeks it sees.

Everything is a grouped aggregation per story plus one site-wide factor.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storylens.functions import param_int
from storylens.operators.events import day_window
from storylens.operators.traffic import production_views


def daily_views(events: DataFrame, run_date: dt.date, history: int) -> DataFrame:
    """Production page views per story and export day over ``[D-history, D-1]``."""
    first, last = day_window(run_date, history)
    return (
        production_views(events, first, last)
        .select("event_day", param_int("article_id").alias("article_id"))
        .where(F.col("article_id").isNotNull())
        .groupBy("article_id", "event_day")
        .agg(F.count(F.lit(1)).alias("views"))
    )


def levels(daily: DataFrame, as_of: list[dt.date], history: int, horizon: int, smoothing: float) -> DataFrame:
    """Per story and as-of date: the ``level`` from the days before, and the
    ``actual`` views of the ``horizon`` days from that date on."""
    norm = sum(smoothing**k for k in range(history))
    age = F.datediff("as_of", "event_day") - 1
    weighted = F.when(age.between(0, history - 1), F.col("views") * F.pow(F.lit(smoothing), age) / F.lit(norm))
    ahead = F.when(age.between(-horizon, -1), F.col("views"))
    return (
        daily.withColumn("as_of", F.explode(F.array(*map(F.lit, as_of))))
        .groupBy("article_id", "as_of")
        .agg(F.sum(weighted).alias("level"), F.coalesce(F.sum(ahead), F.lit(0)).alias("actual"))
        .where("level > 0")
    )


def fitted_factor(past: DataFrame, horizon: int) -> float:
    """The factor on the levels with the least total absolute error."""
    grid = [i / 20 for i in range(41)]
    errors = past.agg(*[F.sum(F.abs(F.col("actual") - F.col("level") * (horizon * f))) for f in grid]).first()
    if errors[0] is None:
        return 1.0
    # Rounded, so that equal errors summed in another order stay equal.
    return min((round(error, 6), factor) for error, factor in zip(errors, grid))[1]


def story_traffic_forecast(
    events: DataFrame, run_date: dt.date, history: int = 14, horizon: int = 7, smoothing: float = 0.5, weeks: int = 4
) -> DataFrame:
    """Forecast page views of every story seen in the last ``history`` days for
    days ``D .. D+horizon-1``; ``weeks`` past horizons fit the factor."""
    past = [run_date - dt.timedelta(days=horizon * i) for i in range(1, weeks + 1)]
    daily = daily_views(events, run_date, history + horizon * weeks)
    factor = fitted_factor(levels(daily, past, history, horizon, smoothing), horizon)
    ahead = levels(daily, [run_date], history, horizon, smoothing).withColumn(
        "h", F.explode(F.sequence(F.lit(0), F.lit(horizon - 1)))
    )
    return ahead.select(
        "article_id",
        F.date_add(F.lit(run_date), F.col("h")).alias("forecast_date"),
        (F.col("level") * F.lit(factor)).alias("forecast_views"),
    )
