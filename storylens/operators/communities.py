"""Groups of stories that readers read together, by modularity.

Parallel Louvain method.  In each sweep every story looks for the neighbouring
group it fits best, first one half of the stories, then the other.  Each sweep draws
new halves, so that neighbours don't trade places for ever.  Once sweeps stop helping, groups become the
nodes of a smaller graph, and the search goes on there.  All sums are sums of
integers, so the same links always give the same groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storylens.operators.graph import connected_components
from storylens.sources.checkpoints import stored

#: A sweep or level counts as a gain if modularity rises by this much.
LEAST_GAIN = 1e-3


def _half_sweep(links: DataFrame, nodes: DataFrame, weight: int, sweep: int, half: int) -> DataFrame:
    """``nodes(node, strength, grp)`` after one of the sweep's halves chose its best groups."""
    turn = F.pmod(F.xxhash64("node", F.lit(sweep)), F.lit(2)) == half
    totals = nodes.groupBy("grp").agg(F.sum("strength").alias("total"))
    near = links.where("src <> dst").join(nodes.select(F.col("node").alias("dst"), "grp"), "dst").groupBy(F.col("src").alias("node"), "grp").agg(F.sum("w").alias("w"))
    moving = nodes.where(turn)
    own = moving.select("node", "grp", F.lit(0).cast("bigint").alias("w"))
    options = near.where(turn).union(own).groupBy("node", "grp").agg(F.sum("w").alias("w"))
    judged = options.join(totals, "grp").join(moving.select("node", "strength", F.col("grp").alias("now")), "node")
    stays = F.col("grp") == F.col("now")
    others = F.col("total") - F.when(stays, F.col("strength")).otherwise(0)
    gain = F.col("w").cast("double") * weight - F.col("strength").cast("double") * others
    best = judged.groupBy("node").agg(F.max_by("grp", F.struct(gain, stays, -F.col("grp"))).alias("best"))
    return nodes.join(best, "node", "left").select("node", "strength", F.coalesce("best", "grp").alias("grp"))


def modularity(links: DataFrame, nodes: DataFrame, weight: int) -> float:
    """Modularity of the grouping ``nodes(node, strength, grp)`` of symmetric ``links(src, dst, w)``."""
    ends = nodes.select(F.col("node").alias("src"), F.col("grp").alias("a")), nodes.select(F.col("node").alias("dst"), F.col("grp").alias("b"))
    inside = links.join(ends[0], "src").join(ends[1], "dst").where("a = b").agg(F.sum("w")).first()[0] or 0
    total = F.sum("strength").cast("decimal(19,0)")
    squares = nodes.groupBy("grp").agg(total.alias("t")).agg(F.sum(F.col("t") * F.col("t"))).first()[0] or 0
    return inside / weight - float(squares) / weight**2


def communities(pairs: DataFrame) -> DataFrame:
    """``node``, ``community`` (its group's smallest node) and ``size`` for weighted links.

    ``pairs`` has two columns of node numbers and a whole weight; both directions and
    repeated links add up.  Groups are connected by their own links.
    """
    a, b, w = pairs.columns
    both = pairs.select(F.col(a).alias("src"), F.col(b).alias("dst"), F.col(w).alias("w"))
    both = both.union(both.select("dst", "src", "w")).groupBy("src", "dst").agg(F.sum("w").alias("w"))
    original = links = stored(both, "story-links")
    weight = links.agg(F.sum("w")).first()[0] or 1
    member, reached, sweep = None, -1.0, 0
    while True:
        nodes = links.groupBy(F.col("src").alias("node")).agg(F.sum("w").alias("strength")).withColumn("grp", F.col("node"))
        best, start, gaining = None, reached, True
        while gaining:
            sweep += 1
            nodes = stored(_half_sweep(links, _half_sweep(links, nodes, weight, sweep, 0), weight, sweep, 1), "story-groups")
            now = modularity(links, nodes, weight)
            gaining = now > reached + LEAST_GAIN
            if now > reached:
                best, reached = nodes, now
        if best is None:
            break
        groups = best.select("node", "grp")
        member = groups if member is None else stored(member.toDF("story", "node").join(groups, "node").select(F.col("story").alias("node"), "grp"), "story-members")
        if reached < start + LEAST_GAIN:
            break
        ends = groups.toDF("src", "a"), groups.toDF("dst", "b")
        links = stored(links.join(ends[0], "src").join(ends[1], "dst").groupBy(F.col("a").alias("src"), F.col("b").alias("dst")).agg(F.sum("w").alias("w")), "group-links")
    if member is None:
        return original.select(F.col("src").alias("node"), F.col("src").alias("community"), F.lit(1).cast("bigint").alias("size"))
    ends = member.toDF("src", "a"), member.toDF("dst", "b")
    within = original.join(ends[0], "src").join(ends[1], "dst").where("a = b").select("src", "dst")
    roots = connected_components(within)
    named = member.select("node").join(roots, "node", "left").select("node", F.coalesce("root", "node").alias("community"))
    return named.join(named.groupBy("community").agg(F.count("*").alias("size")), "community").select("node", "community", "size")
