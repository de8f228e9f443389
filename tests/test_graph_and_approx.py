"""PageRank against a direct power iteration, and approximate aggregates
against their exact counterparts and stated error bounds."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from storylens import catalog
from storylens.operators import graph
from storylens.sources import tables


def _power_iteration(nodes, edges, damping=0.85, iters=500):
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    out = np.zeros(n)
    for s, _, w in edges:
        out[idx[s]] += w
    r = np.full(n, 1.0 / n)
    for _ in range(iters):
        new = np.full(n, (1 - damping) / n + damping * r[out == 0].sum() / n)
        for s, d, w in edges:
            new[idx[d]] += damping * r[idx[s]] * w / out[idx[s]]
        r = new
    return dict(zip(nodes, r))


def test_pagerank_matches_power_iteration(spark):
    # A small graph with a dangling node (4) and a repeated edge.
    rows = [(1, 2, 3), (2, 1, 1), (2, 3, 2), (3, 1, 5), (3, 4, 1), (1, 2, 1)]
    edges = spark.createDataFrame(rows, "src long, dst long, weight long")
    got = {r["node"]: r["rank"] for r in graph.pagerank(spark, edges).collect()}
    want = _power_iteration([1, 2, 3, 4], rows)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for node, rank in want.items():
        assert abs(got[node] - rank) <= 1e-6 * rank


def test_article_pagerank_on_tables(spark, sf001):
    ranks = catalog.article_pagerank(spark, sf001).collect()
    nxt = catalog.story_next_article(spark, sf001).collect()
    rows = [(r["from_article"], r["to_article"], r["transitions"]) for r in nxt]
    nodes = sorted({a for a, _, _ in rows} | {b for _, b, _ in rows})
    want = _power_iteration(nodes, rows)
    got = {r["article_id"]: r["rank"] for r in ranks}
    assert set(got) == set(want)
    for node, rank in want.items():
        assert abs(got[node] - rank) <= 1e-6 * rank


def test_approx_story_users_within_bounds(spark, sf001):
    exact = {r["article_id"]: r["users"] for r in catalog.story_report_30d(spark, sf001).collect()}
    approx = catalog.approx_story_users(spark, sf001).collect()
    errs = []
    for r in approx:
        u = exact.get(r["article_id"])
        if u is None:
            continue
        errs.append(abs(r["users_approx"] - u) <= 0.05 * u + 1)
        assert abs(r["users_approx"] - u) <= 0.15 * u + 1
    assert sum(errs) >= 0.95 * len(errs)


def test_approx_section_sessions_within_bounds(spark, sf001):
    from storylens.operators.traffic import production_views
    from storylens.operators.events import day_window
    from storylens.functions import clean_section, param_int, param_string

    ev = tables.web_events(spark, sf001)
    d = catalog.default_report_date(spark, sf001)
    rows = production_views(ev, *day_window(d, 90)).where(param_string("page_level") == "story")
    exact = {
        r[0]: r[1]
        for r in rows.groupBy(clean_section(param_string("page_section")))
        .agg(F.countDistinct("user_pseudo_id", param_int("ga_session_id")))
        .collect()
    }
    for r in catalog.approx_section_sessions(spark, sf001).collect():
        s = exact[r["page_section"]]
        assert abs(r["sessions_approx"] - s) <= 0.05 * s + 1


def test_approx_quantiles_within_rank_bounds(spark, sf001):
    paths = tables.path_loads(spark, sf001)
    values = {}
    for r in paths.select("purchase_date", "days_before_purchase").collect():
        values.setdefault(r[0], []).append(r[1])
    for r in catalog.approx_days_before_quantiles(spark, sf001).collect():
        vals = np.array(values[r["purchase_date"]])
        n = len(vals)
        for q, col in ((0.1, "q10"), (0.25, "q25"), (0.5, "q50"), (0.75, "q75"), (0.9, "q90")):
            v = r[col]
            assert -29 <= v <= 0
            assert (vals < v).sum() <= (q + 0.01) * n
            assert (vals <= v).sum() >= (q - 0.01) * n


def test_approx_top_stories_are_the_top(spark, sf001):
    top = catalog.approx_top_stories(spark, sf001).collect()
    assert [r["rank"] for r in top] == list(range(1, len(top) + 1))
    counts = [r["views_approx"] for r in top]
    assert counts == sorted(counts, reverse=True)
