"""Persons, erasure, story groups and recommendations on rows made up for the test."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter, defaultdict

import pytest
from storylens.operators import communities, identities
from storylens.plans.erasure import PERSONAL, erase_readers
from storylens.sources import tables
from tests.events_builder import event, frame, micros

DAY = dt.date(2026, 1, 5)


def _login(user, account):
    return event(DAY, "page_view", user, micros(dt.datetime(2026, 1, 5, 9)), {"dti_id": account})


def test_chains_of_accounts_make_one_person(spark):
    pairs = [("c", 1), ("b", 1), ("b", 2), ("a", 2), ("x", None), ("y", 3), (None, 1), (None, 3), ("b", 1)]
    found = {tuple(r) for r in identities.reader_identities(frame(spark, [_login(*p) for p in pairs])).collect()}
    assert found == {("a", "a", 3, 2), ("b", "a", 3, 2), ("c", "a", 3, 2), ("x", "x", 1, 0), ("y", "y", 1, 1)}


def test_persons_equal_a_direct_search(spark):
    """Random logins, with one account that a third of all browsers share."""
    rng = random.Random(5)
    pairs = [(f"u{rng.randrange(300):03}", 0 if rng.random() < 0.3 else rng.randrange(1, 250)) for _ in range(350)]
    near = defaultdict(set)
    for user, account in pairs:
        near[user].add(account)
        near[account].add(user)
    expected, seen = set(), set()
    for start in sorted(u for u, _ in pairs):
        if start in seen:
            continue
        group, todo = {start}, [start]
        while todo:
            new = near[todo.pop()] - group
            group |= new
            todo += new
        users = {x for x in group if isinstance(x, str)}
        seen |= users
        expected |= {(u, start, len(users), len(group) - len(users)) for u in users}
    assert {tuple(r) for r in identities.reader_identities(frame(spark, [_login(*p) for p in pairs])).collect()} == expected


def _contents(spark, folder, name):
    return Counter(map(repr, tables.read_table(spark, folder, name).collect()))


def test_erasure_leaves_other_rows_alone_and_can_be_repeated(spark, odd, scratch):
    first, second = os.path.join(scratch, "first"), os.path.join(scratch, "second")
    gone = tables.path_loads(spark, odd).select("user_id").distinct().orderBy("user_id").limit(5)
    ids = {r[0] for r in gone.collect()}
    counts = {r["table_name"]: r for r in erase_readers(spark, odd, first, gone).collect()}
    for name, column in PERSONAL.items():
        before, after = tables.read_table(spark, odd, name), _contents(spark, first, name)
        assert after == Counter(repr(r) for r in before.collect() if r[column] not in ids)
        assert counts[name]["rows_before"] - counts[name]["rows_erased"] == sum(after.values())
    assert counts["path_loads"]["readers_erased"] == len(ids)
    again = erase_readers(spark, first, second, spark.createDataFrame([(i,) for i in ids], "id string")).collect()
    assert all(r["rows_erased"] == 0 for r in again)
    assert all(_contents(spark, first, name) == _contents(spark, second, name) for name in PERSONAL)


def test_erasure_does_not_overwrite_its_source(spark, odd):
    with pytest.raises(ValueError):
        erase_readers(spark, odd, odd + "/")


def _modularity(links, group):
    strength, inside = Counter(), 0
    for a, b, w in links:
        strength[group[a]] += w
        strength[group[b]] += w
        inside += w * (group[a] == group[b])
    total = sum(w for *_, w in links)
    return inside / total - sum((s / (2 * total)) ** 2 for s in strength.values())


def test_groups_find_planted_communities(spark):
    """Eight groups of ten stories with a few links between them."""
    rng = random.Random(3)
    links = [(10 * g + a, 10 * g + b, rng.randrange(1, 4)) for g in range(8) for a in range(10) for b in range(a) if rng.random() < 0.6]
    links += [(rng.randrange(40), 40 + rng.randrange(40), 1) for _ in range(20)]
    rows = communities.communities(spark.createDataFrame(links, "a bigint, b bigint, w bigint")).collect()
    found = {r["node"]: r["community"] for r in rows}
    assert len(rows) == len(found) == len({x for a, b, _ in links for x in (a, b)})
    assert _modularity(links, found) >= 0.97 * _modularity(links, {x: x // 10 for x in found})
    sizes = Counter(found.values())
    assert all(r["size"] == sizes[r["community"]] and min(n for n, c in found.items() if c == r["community"]) == r["community"] for r in rows)


def _merged_greedily(links):
    """Groups from merging, again and again, the two whose union raises modularity most."""
    group = {x: x for a, b, _ in links for x in (a, b)}
    best = _modularity(links, group)
    while True:
        tries = {(group[a], group[b]) for a, b, _ in links if group[a] != group[b]}
        options = [{n: (x if g == y else g) for n, g in group.items()} for x, y in tries]
        value, _, group_ = max(((_modularity(links, o), i, o) for i, o in enumerate(options)), default=(best, 0, group))
        if value <= best:
            return best
        best, group = value, group_


def test_groups_without_clear_communities_are_as_good_as_greedy_merging(spark):
    rng = random.Random(11)
    links = list({(a, b): (a, b, rng.randrange(1, 3)) for a, b in ((rng.randrange(90), rng.randrange(90)) for _ in range(180)) if a < b}.values())
    rows = communities.communities(spark.createDataFrame(links, "a bigint, b bigint, w bigint")).collect()
    assert _modularity(links, {r["node"]: r["community"] for r in rows}) >= 0.95 * _merged_greedily(links)


def test_no_links_give_no_groups(spark):
    assert communities.communities(spark.createDataFrame([], "a bigint, b bigint, w bigint")).collect() == []
