"""Mixing sources to target shares along a training curriculum.

Every source has a weight that moves linearly from the start of training to its
end.  The integral of the weight is the source's share of all words; the
integral up to a moment is the share of its words due by then.  Turning that
around gives each document the moment it is due, and sorting by moment gives the
training order, in which each document is then found as often as it is taken.
"""

from __future__ import annotations

from math import ceil, log2

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storylens.llm.storage import keyed, stored, unused_name

WORD = r"[^\x20\x09-\x0D]+"
#: Documents of one source that one task sorts.
BLOCK_ROWS = 50_000


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text.cast("string"), F.lit(WORD)), F.lit(0)).cast("long")


def numbered(rows: DataFrame, *order: Column) -> DataFrame:
    """``rows`` with ``number``, their place in the order from 0.

    Rows are dealt out by range; each range adds the sizes of those before it.
    """
    ranges = stored(rows.repartitionByRange(*order).withColumn("range", F.spark_partition_id()), "ranges")
    sizes = ranges.groupBy("range").count()
    before = F.sum("count").over(Window.orderBy("range")) - F.col("count")
    place = F.row_number().over(Window.partitionBy("range").orderBy(*order)) - 1
    return ranges.join(sizes.select("range", before.alias("before")), "range").withColumn("number", F.col("before") + place).drop("range", "before")


def source_targets(sources: DataFrame, max_repeats: float) -> DataFrame:
    """``sources(key, weight, source_size)`` with ``target``.

    The targets share out the sum of all sizes by weight.  A target stops at
    ``max_repeats`` times its source's size, and what it leaves is shared among
    the others by weight, until none is above.  The level, words per unit of
    weight, rises from round to round; each round is one small aggregation.
    """
    cap, level = F.col("source_size") * max_repeats, 0.0
    while True:
        full = cap <= F.lit(level) * F.col("weight")
        total, closed, open_weight = sources.agg(
            F.sum("source_size").cast("double"), F.sum(F.when(full, cap).otherwise(0.0)), F.sum(F.when(full, 0.0).otherwise(F.col("weight")))
        ).first()
        if not open_weight or (total - closed) / open_weight <= level:
            return sources.withColumn("target", F.when(full, cap).otherwise(F.lit(level) * F.col("weight")).cast("double"))
        level = (total - closed) / open_weight


def sorted_by_moment(plan: DataFrame) -> DataFrame:
    """``plan`` with each document's ``taken`` words and ``places`` in the training order.

    All repeats of all documents are sorted by their ``positions``; both columns are
    read off the sorted rows.  Documents that aren't taken come after the others.
    """
    rows = keyed(plan, "row")
    repeats = rows.select("row", F.struct(*plan.columns).alias("doc"), F.explode_outer("positions").alias("position"))
    order = numbered(repeats, F.col("position").asc_nulls_last(), F.col("doc.doc_id"), F.col("row"))
    due = F.col("position").isNotNull()
    found = order.groupBy("row").agg(
        F.first("doc").alias("doc"),
        F.sum(F.when(due, F.col("doc.size")).otherwise(0)).alias("taken"),
        F.sort_array(F.collect_list(F.when(due, F.col("number")))).alias("places"),
    )
    return found.select("doc.*", "taken", "places")


def mix(docs: DataFrame, weights: DataFrame, max_repeats: int = 3, seed: int = 0, row: str = "doc_id") -> DataFrame:
    """How often and when each document is trained on, one row for each of ``docs``.

    ``docs`` has ``doc_id``, ``source``, ``text``; ``weights`` has one row a
    ``source`` (null allowed) with ``start_weight`` and ``end_weight`` above 0.
    Returned: ``doc_id``, ``source``, ``size`` in words, ``source_size``,
    ``target``, ``taken`` (size times repeats), ``positions``, one moment between 0
    and 1 for each repeat, and ``places``, where the repeats stand in the training
    order, from 0.  Where ids are missing or repeated, ``row`` names a column of
    ``docs`` that tells rows apart; it is returned as ``doc_id``.

    A source is read through in an order drawn by ``seed``: whole passes first,
    then the part of a pass that its target still needs.  Of the others, those
    that fit close the last gap, the longest first, until none fits.  Documents of no
    words follow their neighbours in the order.  Sources without a weight are not taken.
    """
    key = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    drawn = [] if row == "doc_id" else ["text"]  # rows without an id are dealt out too
    sized = stored(
        docs.select(F.col(row).alias("doc_id"), key.alias("key"), word_count(F.col("text")).alias("size"), F.xxhash64(F.lit(seed), "doc_id", *drawn).alias("draw")), "sizes"
    )
    schedule = weights.select(key.alias("key"), F.col("start_weight").cast("double").alias("a"), F.col("end_weight").cast("double").alias("b"))
    sources = stored(
        sized.groupBy("key").agg(F.sum("size").alias("source_size"), F.count("*").alias("n")).join(schedule, "key", "left").withColumn("weight", F.coalesce((F.col("a") + F.col("b")) / 2, F.lit(0.0))),
        "sources",
    )
    targets = stored(source_targets(sources, float(max_repeats)), "targets")

    # words of the source before each document: sums of blocks, then sums within a block
    largest = targets.agg(F.max("n")).first()[0] or 1
    bits = max(1, ceil(log2(max(1, largest / BLOCK_ROWS))))
    blocks = sized.withColumn("block", F.shiftright("draw", 64 - bits))
    sums = blocks.groupBy("key", "block").agg(F.sum("size").alias("words"))
    offsets = sums.select("key", "block", (F.sum("words").over(Window.partitionBy("key").orderBy("block")) - F.col("words")).alias("offset"))
    within = F.sum("size").over(Window.partitionBy("key", "block").orderBy("draw", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0))
    placed = blocks.withColumn("upto", within).join(stored(offsets, "offsets"), ["key", "block"])
    placed = placed.select("doc_id", "key", "size", "block", (F.col("offset") + F.col("upto") - F.col("size")).alias("before"))

    passes = F.coalesce(F.floor(F.col("target") / F.expr("nullif(source_size, 0)")), F.lit(0))
    plan = placed.join(targets.drop("weight", "n"), "key").withColumn("passes", passes)
    plan = plan.withColumn("rest", F.col("target") - F.col("passes") * F.col("source_size"))
    plan = stored(plan.withColumn("again", (F.col("rest") > 0) & (F.col("before") + F.col("size") <= F.col("rest"))), "passes")

    gaps = plan.groupBy("key").agg((F.first("rest") - F.sum(F.when(F.col("again"), F.col("size")).otherwise(0))).alias("gap"))
    fitting = plan.where(~F.col("again")).join(gaps, "key").where("size > 0 and size <= gap")
    counts = stored(fitting.groupBy("key", "size", "block").agg(F.first("gap").alias("gap"), F.count("*").alias("n")), "fitting")
    # how many of each size: all of a size or as many as the gap holds, so none that fits is left
    fill = F.expr(
        "aggregate(sizes, struct(cast(gap as double) as gap, cast(array() as array<struct<size:bigint,take:bigint>>) as took),"
        " (a, x) -> if(x.size <= a.gap, struct(a.gap - x.size * least(x.n, floor(a.gap / x.size)) as gap,"
        " concat(a.took, array(struct(x.size as size, least(x.n, floor(a.gap / x.size)) as take))) as took), a)).took"
    )
    sizes = counts.groupBy("key", "size").agg(F.first("gap").alias("gap"), F.sum("n").alias("n"))
    sizes = sizes.groupBy("key").agg(F.first("gap").alias("gap"), F.sort_array(F.collect_list(F.struct("size", "n")), asc=False).alias("sizes"))
    takes = sizes.select("key", F.inline(fill))
    # which ones: the first in the order, block by block
    earlier = F.sum("n").over(Window.partitionBy("key", "size").orderBy("block")) - F.col("n")
    quotas = counts.withColumn("earlier", earlier).join(takes, ["key", "size"]).where("take > earlier").select("key", "size", "block", (F.col("take") - F.col("earlier")).alias("quota"))
    nth = F.row_number().over(Window.partitionBy("key", "size", "block").orderBy("before"))
    closing = fitting.join(quotas, ["key", "size", "block"]).withColumn("nth", nth).where("nth <= quota")
    closing = closing.groupBy("key", "size", "block").agg(F.first("gap").alias("gap"), F.max("before").alias("last"))
    plan = plan.join(stored(closing, "closing"), ["key", "size", "block"], "left")

    last = ~F.col("again") & (F.col("before") <= F.col("last"))
    # drawn moments spread them evenly over the gap
    along = F.shiftrightunsigned(F.xxhash64("key", "before"), 11) / F.lit(2.0**53)
    whole = F.transform(F.sequence(F.lit(0), F.lit(max_repeats)), lambda i: F.when(i < F.col("passes"), i * F.col("source_size") + F.col("before")))
    partly = F.when(F.col("again"), F.col("passes") * F.col("source_size") + F.col("before")).when(last, F.col("target") - F.col("gap") + along * (F.col("gap") - F.col("size")))
    due = F.array_compact(F.concat(whole, F.array(partly)).cast("array<double>"))

    def moment(words: Column) -> Column:
        share = F.least(F.lit(1.0), (words + F.col("size") / 2) / F.col("target"))
        demand = share * (F.col("a") + F.col("b"))
        return demand / (F.col("a") + F.sqrt(F.col("a") * F.col("a") + (F.col("b") - F.col("a")) * demand))

    plan = plan.withColumn("positions", F.when(F.col("target") > 0, F.transform(due, moment)).otherwise(F.array().cast("array<double>")))
    source = F.when(F.col("key") != "", F.substring("key", 2, 2**31 - 1)).alias("source")
    mixed = sorted_by_moment(plan.select("doc_id", source, "size", "source_size", "target", "positions"))
    return mixed.select("doc_id", "source", "size", "source_size", "target", "taken", "positions", "places")


def in_training_order(docs: DataFrame, plan: DataFrame, row: str = "doc_id") -> DataFrame:
    """``docs`` as the mix trains on them: repeated, sorted by position.

    ``position`` is each row's moment, in place of a column of that name.  Rows of
    ``docs`` without a place in the plan go.  ``row`` is the column that
    the plan was made with and must be unique in ``docs``.
    """
    own = unused_name(docs, "due_id")
    due = plan.select(F.col("doc_id").alias(own), F.explode("positions").alias("position"))
    return docs.drop("position").join(due, F.col(row) == F.col(own)).orderBy("position", row).drop(own)
