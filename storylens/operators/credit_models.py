"""Model-based purchase credit: Markov removal effects and Shapley values.

Buyer paths are buyer-days of the stored purchase paths; non-buyer paths are,
per browser, its non-subscriber reading in the same window, if it did not
purchase.

**Removal effect.**  Readers move between sections: each reading day of a path
is a step to the section read most that day, and a path ends in a purchase or
without one.  The counts of these moves, over buyers and non-buyers, make a
Markov chain.  A section's removal effect is the part of the chance to buy that
is lost when every move into it ends the path instead.  Sections share the
conversions in proportion to their effects, and the stories of a section share
its part by the number of buyer paths they are on.  Stories aren't states
themselves: a site has few sections, so the chain is a small matrix however many
stories and readers there are.

**Shapley value.**  Sections are players; a coalition ``S`` is worth the
conversions of buyer paths whose section set lies within ``S``.  For that
game the Shapley value of a section is the sum, over buyer paths that
contain it, of one over the number of distinct sections on the path
(Zhao et al., 2018), so it is exact with one aggregation and no
enumeration of coalitions.

Every step is a grouped aggregation over whole tables; no path is
collected into one task.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storylens.config import PAGE_VIEW, PURCHASE
from storylens.functions import clean_section, is_all_digits, is_production_url, iso_text_to_date, param_int, param_string
from storylens.operators.events import day_window, scan_days

BUYER_DAY = ("purchase_date", "user_id")

# States of the chain beside the sections.
START, BOUGHT, LEFT, NO_SECTION = "(start)", "(bought)", "(left)", "(none)"


def buyer_paths_in_window(paths: DataFrame, run_date: dt.date, days: int = 30) -> DataFrame:
    """Stored path rows of purchase days ``[D-days, D-1]`` with all-digit story ids."""
    first, last = day_window(run_date, days)
    return paths.where(
        iso_text_to_date("purchase_date").between(F.lit(first), F.lit(last)) & is_all_digits("article_id")
    )


def nonbuyer_reads(events: DataFrame, run_date: dt.date, days: int = 30) -> DataFrame:
    """``views`` per browser, day, story id (text) and section: production
    non-subscriber views in the window, of browsers without a purchase in it."""
    first, last = day_window(run_date, days)
    rows = scan_days(events, first, last)
    buyers = rows.where((F.col("event_name") == PURCHASE) & F.col("user_pseudo_id").isNotNull()).select(
        "user_pseudo_id"
    ).distinct()
    views = rows.where((F.col("event_name") == PAGE_VIEW) & F.col("user_pseudo_id").isNotNull()).where(
        is_production_url(param_string("full_url")) & param_int("dti_id").isNull()
    ).select(
        "user_pseudo_id",
        "event_day",
        param_int("article_id").cast("string").alias("article_id"),
        clean_section(param_string("page_section")).alias("section"),
    )
    reads = views.groupBy(*views.columns).agg(F.count(F.lit(1)).alias("views"))
    return reads.join(buyers, "user_pseudo_id", "left_anti")


def section_moves(reads: DataFrame, path: list[str], end: str) -> DataFrame:
    """``moves`` of all paths by ``source`` and ``target``, from START to ``end``.

    ``reads`` has the columns of ``path``, a ``day`` that sorts, ``section`` and
    ``views``.  A path has one step a day, to its most-read section.
    """
    per_day = reads.groupBy(*path, "day", "section").agg(F.sum("views").alias("views"))
    steps = per_day.groupBy(*path, "day").agg(F.max_by("section", F.struct("views", "section")).alias("section"))
    order = Window.partitionBy(*path).orderBy("day")
    onward = F.struct(F.col("section").alias("source"), F.lead("section", 1, end).over(order).alias("target"))
    entry = F.struct(F.lit(START).alias("source"), F.col("section").alias("target"))
    first = F.row_number().over(order) == 1
    moves = steps.select(F.when(first, F.array(entry, onward)).otherwise(F.array(onward)).alias("moves"))
    return moves.select(F.inline("moves")).groupBy("source", "target").agg(F.count(F.lit(1)).alias("moves"))


def removal_effects(moves: list[tuple[str, str, int]]) -> dict[str, float]:
    """Per section: the part of the chance to reach BOUGHT from START that is
    lost when moves into the section lead nowhere."""
    states = [START] + sorted({source for source, _, _ in moves} - {START})
    place = {state: i for i, state in enumerate(states)}
    inner, bought, out = np.zeros((len(states), len(states))), np.zeros(len(states)), np.zeros(len(states))
    for source, target, n in moves:
        out[place[source]] += n
        if target == BOUGHT:
            bought[place[source]] += n
        elif target != LEFT:
            inner[place[source], place[target]] += n
    if not bought.any():
        return {state: 0.0 for state in states[1:]}
    inner, bought = inner / out[:, None], bought / out

    def chance(matrix: np.ndarray) -> float:
        return np.linalg.solve(np.eye(len(states)) - matrix, bought)[0]

    whole, effects = chance(inner), {}
    for state in states[1:]:
        without = inner.copy()
        without[:, place[state]] = 0
        effects[state] = float(1 - chance(without) / whole)
    return effects


def markov_removal_effects(paths: DataFrame, events: DataFrame, run_date: dt.date, days: int = 30) -> DataFrame:
    """Per story and section: buyer paths through it, the section's removal
    effect, and the story's share of the window's conversions."""
    named = F.coalesce("section", F.lit(NO_SECTION))
    buyer = buyer_paths_in_window(paths, run_date, days).select(
        *BUYER_DAY,
        F.col("days_before_purchase").alias("day"),
        "article_id",
        clean_section("section").alias("section"),
        F.lit(1).alias("views"),
    ).withColumn("section", named)
    other = nonbuyer_reads(events, run_date, days).withColumnRenamed("event_day", "day").withColumn("section", named)
    chain = section_moves(buyer, list(BUYER_DAY), BOUGHT).unionByName(section_moves(other, ["user_pseudo_id"], LEFT))
    # At most one row per pair of sections and kind of path.
    moves = [tuple(r) for r in chain.collect()]
    effects = removal_effects(moves)
    conversions = sum(n for _, target, n in moves if target == BOUGHT)

    on_path = buyer.select(*BUYER_DAY, "article_id", "section").distinct()
    stories = on_path.groupBy("article_id", "section").agg(F.count(F.lit(1)).alias("buyer_paths"))
    reached = {r["section"]: r["n"] for r in stories.groupBy("section").agg(F.sum("buyer_paths").alias("n")).collect()}
    total = sum(effects.get(section, 0.0) for section in reached)
    rows = [
        (section, effects.get(section, 0.0), effects.get(section, 0.0) / total * conversions / n if total else 0.0)
        for section, n in reached.items()
    ]
    sections = stories.sparkSession.createDataFrame(rows, "section string, removal_effect double, per_path double")
    return stories.join(F.broadcast(sections), "section").select(
        "article_id",
        F.nullif("section", F.lit(NO_SECTION)).alias("page_section"),
        "buyer_paths",
        "removal_effect",
        (F.col("buyer_paths") * F.col("per_path")).alias("credit"),
    )


def shapley_section_credit(paths: DataFrame, events: DataFrame, run_date: dt.date, days: int = 30) -> DataFrame:
    """Per cleaned section: Shapley credit of the window's conversions, buyer
    paths through it, and its non-buyer readers for scale."""
    buyer = buyer_paths_in_window(paths, run_date, days).select(
        *BUYER_DAY, clean_section("section").alias("section")
    ).distinct()
    sizes = buyer.groupBy(*BUYER_DAY).agg(F.count(F.lit(1)).alias("k"))
    shares = buyer.join(sizes, list(BUYER_DAY)).groupBy("section").agg(
        F.sum(F.lit(1.0) / F.col("k")).alias("credit"), F.count(F.lit(1)).alias("buyer_paths")
    )
    readers = (
        nonbuyer_reads(events, run_date, days)
        .groupBy("section")
        .agg(F.countDistinct("user_pseudo_id").alias("other_readers"))
    )
    j = shares.join(readers, shares["section"].eqNullSafe(readers["section"]), "full")
    return j.select(
        F.coalesce(shares["section"], readers["section"]).alias("page_section"),
        F.coalesce("credit", F.lit(0.0)).alias("credit"),
        F.coalesce("buyer_paths", F.lit(0)).alias("buyer_paths"),
        F.coalesce("other_readers", F.lit(0)).alias("other_readers"),
    )
