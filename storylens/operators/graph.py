"""Graphs given as tables of links: PageRank and connected components.

PageRank is a power iteration on DataFrames.  Transition probabilities are computed and
partitioned by source once; every iteration joins the rank vector to them,
sums contributions per target and adds the teleport and dangling mass.
Each iteration writes the new rank vector (one row per node) with
``checkpoint()`` into the session's checkpoint folder, which cuts lineage,
then reads one small aggregate (dangling mass and largest change) from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storylens.sources.checkpoints import ensure_checkpoint_dir, stored


def pagerank(
    spark: SparkSession,
    edges: DataFrame,
    damping: float = 0.85,
    rel_tol: float = 5e-7,
    max_iter: int = 300,
) -> DataFrame:
    """Ranks ``(node, rank)`` of the graph of weighted edges ``(src, dst, weight)``.

    Ranks sum to 1.  Iterates until the remaining error, bounded by
    ``change * damping / (1 - damping)``, is below ``rel_tol`` times the
    smallest possible rank ``(1 - damping) / N``; raises if ``max_iter``
    iterations don't get there.
    """
    ensure_checkpoint_dir(spark)
    e = edges.groupBy("src", "dst").agg(F.sum("weight").alias("edge_weight"))
    out_w = e.groupBy("src").agg(F.sum("edge_weight").alias("out_weight"))
    e = e.join(out_w, "src").select("src", "dst", (F.col("edge_weight") / F.col("out_weight")).alias("p"))
    e = e.repartition("src").checkpoint()
    ends = e.select(F.col("src").alias("node")).union(e.select(F.col("dst").alias("node"))).distinct()
    sources = out_w.select(F.col("src").alias("node"), F.lit(True).alias("has_out"))
    n_out = F.col("has_out").isNotNull()
    ranks = ends.join(sources, "node", "left").select("node", n_out.alias("has_out")).checkpoint()
    n = ranks.count()
    if n == 0:
        return ranks.select("node", F.lit(0.0).alias("rank"))
    ranks = ranks.withColumn("rank", F.lit(1.0 / n)).checkpoint()
    tol = rel_tol * (1.0 - damping) / n * (1.0 - damping) / damping
    dangling = ranks.where(~F.col("has_out")).agg(F.coalesce(F.sum("rank"), F.lit(0.0))).first()[0]
    for _ in range(max_iter):
        contrib = (
            e.join(ranks.select(F.col("node").alias("src"), "rank"), "src")
            .groupBy(F.col("dst").alias("node"))
            .agg(F.sum(F.col("rank") * F.col("p")).alias("c"))
        )
        base = (1.0 - damping) / n + damping * dangling / n
        step = ranks.join(contrib, "node", "left").select(
            "node",
            "has_out",
            (F.lit(base) + F.lit(damping) * F.coalesce("c", F.lit(0.0))).alias("rank"),
            F.col("rank").alias("old"),
        )
        # Written every iteration: the plan stays a few operators deep and a
        # lost executor costs at most one iteration.
        step = step.checkpoint()
        stats = step.agg(
            F.coalesce(F.sum(F.when(~F.col("has_out"), F.col("rank"))), F.lit(0.0)).alias("d"),
            F.max(F.abs(F.col("rank") - F.col("old"))).alias("change"),
        ).first()
        ranks, dangling = step.drop("old"), stats["d"]
        if stats["change"] < tol:
            return ranks.select("node", "rank")
    raise RuntimeError(f"ranks did not settle in {max_iter} iterations")


def connected_components(links: DataFrame, max_rounds: int = 60) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected to.

    ``links`` has two columns of one comparable type; nodes without a link to
    another node don't appear, and links with a null end are ignored.  Each
    round hangs every node's larger neighbours, then its smaller ones, on the
    smallest node next to it, until every component is a star.  The links stay
    in Spark; the driver sees their number and checksum only.
    """
    a, b = links.columns
    tree = stored(
        links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("high") > F.col("low")))
        .distinct(),
        "links",
    )
    before = None
    for _ in range(max_rounds):
        now = tree.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return tree.select(F.col("high").alias("node"), F.col("low").alias("root")).union(
                tree.select("low", "low").distinct()
            )
        before = now
        both = tree.select(F.col("high").alias("at"), F.col("low").alias("near")).union(tree.select("low", "high"))
        nearest = both.groupBy("at").agg(F.least(F.min("near"), F.first("at")).alias("least"))
        large = both.join(nearest, "at").where("near > at").select(F.col("near").alias("high"), F.col("least").alias("low")).distinct()
        least = large.groupBy("high").agg(F.min("low").alias("least"))
        small = (
            large.join(least, "high")
            .select(F.explode(F.array(F.struct("high", F.col("least").alias("low")), F.struct(F.col("low").alias("high"), F.col("least").alias("low")))).alias("x"))
            .select("x.high", "x.low")
            .where("high > low")
            .distinct()
        )
        tree = stored(small, "links")
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")
