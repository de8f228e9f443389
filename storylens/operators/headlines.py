"""How the headlines of stories changed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storylens.operators.stories import variant_rows_with_day


def story_headline_history(events: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Each story's successive headlines, with the days they were valid and the
    story's views on these days.

    A day's headline is the one with the most views, ties going to the smallest
    text.  A headline that returns is a new version.  The newest version has no
    last day.
    """
    rows = variant_rows_with_day(events, first, last).where("article_id >= 0 and page_name is not null")
    counted = rows.groupBy("article_id", "event_day", "page_name").agg(F.count(F.lit(1)).alias("n"))
    top = F.min(F.struct((-F.col("n")).alias("fewest"), "page_name")).getField("page_name")
    days = counted.groupBy("article_id", "event_day").agg(top.alias("page_name"), F.sum("n").alias("views"))
    in_order = Window.partitionBy("article_id").orderBy("event_day")
    changed = ~F.col("page_name").eqNullSafe(F.lag("page_name").over(in_order))
    numbered = days.withColumn("changed", changed).withColumn("version", F.count_if("changed").over(in_order).cast("int"))
    versions = numbered.groupBy("article_id", "version").agg(
        F.first("page_name").alias("page_name"), F.min("event_day").alias("valid_from"), F.sum("views").alias("pageviews")
    )
    following = F.lead("valid_from").over(Window.partitionBy("article_id").orderBy("version"))
    return versions.select("article_id", "version", "page_name", "valid_from", F.date_sub(following, 1).alias("valid_to"), "pageviews")
