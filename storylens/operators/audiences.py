"""How many different readers sections have, alone and together, over any range of days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storylens.functions import clean_section, param_string
from storylens.operators.traffic import production_views
from storylens.sources.sinks import load_partitions

#: 2 to this power is the most readers that a summary holds one by one; beyond, its
#: counts are off by less than 1 % in two of three cases.
SKETCH_SIZE = 14


def section_readers(events: DataFrame, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """``event_day, page_section, user_pseudo_id`` of every story view by a known browser."""
    views = production_views(events, first, last).where(F.col("user_pseudo_id").isNotNull() & (param_string("page_level") == "story"))
    return views.select("event_day", clean_section(param_string("page_section")).alias("page_section"), "user_pseudo_id")


def exact_reach_any_window(events: DataFrame) -> DataFrame:
    """Each section's exact number of distinct readers for every pair of days.

    A reader's visits to a section become steps from one active day to the next.  A
    range of days has a reader once: at the step that ends in the range and began
    before it.  So steps are counted by their two days, and every range is a sum of
    these counts.  What is kept per section depends on the number of days only,
    however many readers there are.
    """
    active = section_readers(events).distinct()
    days = active.select("event_day").distinct().withColumn("day", F.row_number().over(Window.orderBy("event_day")))
    dated = active.join(F.broadcast(days), "event_day")  # one row a day of the export
    visits = Window.partitionBy("page_section", "user_pseudo_id").orderBy("day")
    steps = dated.select("page_section", "day", F.coalesce(F.lag("day").over(visits), F.lit(0)).alias("before"))
    steps = steps.groupBy("page_section", "day", "before").agg(F.count("*").alias("n"))
    # readers active on a day who were not active since a first day
    since = Window.partitionBy("page_section", "day").orderBy("before")
    until = F.coalesce(F.lead("before").over(since), F.col("day"))
    new = steps.select("page_section", "day", "before", F.sum("n").over(since).alias("n"), until.alias("until"))
    new = new.select("page_section", "day", "n", F.explode(F.sequence(F.col("before") + 1, "until")).alias("first"))
    # summed over the days from that first one on
    along = Window.partitionBy("page_section", "first").orderBy("day")
    newest = days.agg(F.max("day")).first()[0] or 0
    following = F.coalesce(F.lead("day").over(along) - 1, F.lit(newest))
    reach = new.select("page_section", "first", "day", F.sum("n").over(along).alias("readers"), following.alias("until"))
    reach = reach.select("page_section", "first", "readers", F.explode(F.sequence("day", "until")).alias("last"))
    names = [F.broadcast(days.select(F.col("day").alias(place), F.col("event_day").alias(name))) for place, name in (("first", "from_day"), ("last", "to_day"))]
    return reach.join(names[0], "first").join(names[1], "last").select("page_section", "from_day", "to_day", "readers")


def daily_summaries(events: DataFrame, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """One sketch of the readers per day and section; its size is limited whatever their number."""
    rows = section_readers(events, first, last).where(F.col("page_section").isNotNull())
    return rows.groupBy("event_day", "page_section").agg(F.theta_sketch_agg("user_pseudo_id", SKETCH_SIZE).alias("readers"))


def store_daily_summaries(events: DataFrame, path: str, first: dt.date | None = None, last: dt.date | None = None) -> None:
    """Write the summaries of these days at ``path``; those of other days stay as they are."""
    load_partitions(daily_summaries(events, first, last), path, "event_day")


def audience_overlap(summaries: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Readers that each two sections have, alone and in common, from stored summaries.

    A section's daily sketches are united and those of two sections intersected.
    The estimates are exact as long as a section has no more readers in the range
    than a sketch can hold.
    """
    days = summaries.where(F.col("event_day").between(F.lit(first), F.lit(last)))
    sections = days.groupBy("page_section").agg(F.theta_union_agg("readers", SKETCH_SIZE).alias("readers"))
    a, b = (sections.select(F.col("page_section").alias(f"section_{x}"), F.col("readers").alias(x)) for x in "ab")
    pairs = a.join(b, F.col("section_a") < F.col("section_b"))  # one row for each two sections is the result
    return pairs.select(
        "section_a", "section_b",
        F.theta_sketch_estimate("a").alias("readers_a"),
        F.theta_sketch_estimate("b").alias("readers_b"),
        F.theta_sketch_estimate(F.theta_intersection("a", "b")).alias("readers_both"),
    )
