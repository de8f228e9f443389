"""Classifier, near duplicates, lines, mixing, packing and identifiers on small rows."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from storylens.llm import identifiers, lines, mixing, packing, quality, queries, simhash
from storylens.operators.graph import connected_components

DOCS = "doc_id bigint, text string, source string, score string, __site string"
LONG = "word " * 30_000
#: null, empty, very long and repeated texts, with columns named like results
ODD = [(1, None, None, "x", "y"), (2, "", "a", None, "y"), (3, LONG, "a", "x", None), (4, "same text here", "a", "x", "y"), (4, "same text here", "a", "x", "y"), (5, "\n \n", None, "x", "y")]


@pytest.fixture(scope="module")
def odd_docs(spark):
    return spark.createDataFrame(ODD, DOCS)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def test_classifier_tells_held_out_rows_apart(spark, sf001):
    rows = queries.quality_scores(spark, sf001).where("held_out").join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id").toPandas()
    assert rows.score.between(0, 1).all()
    assert (rows.predicted == rows.quality).mean() > 0.95


def test_classifier_on_odd_rows(spark, odd_docs, no_docs):
    one_class = spark.createDataFrame([(2, 1), (3, 1), (None, 0), (4, None)], "doc_id bigint, label int")
    model = quality.train(odd_docs, one_class)
    scores = [r.score for r in quality.score(odd_docs, model).collect()]
    assert len(scores) == len(ODD) and len(set(scores)) == 1 and 0.5 < scores[0] < 1
    assert quality.score(no_docs, quality.train(no_docs, one_class)).count() == 0


def _plain_fingerprint(text, size):
    import xxhash

    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0


@pytest.mark.parametrize("text", [None, "", "One", "one two three", "A b c d e É é", "x\x0by  z\tq r s", "a b c d " * 50])
def test_fingerprint_equals_its_definition(text):
    assert simhash.fingerprint(text, 4) % (1 << 64) == _plain_fingerprint(text, 4)


def _roots(nodes, linked):
    root = {n: n for n in nodes}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in nodes:
        for b in nodes:
            if a < b and linked(a, b) and find(a) != find(b):
                root[max(find(a), find(b))] = min(find(a), find(b))
    return {n: find(n) for n in nodes}


@pytest.mark.parametrize("crowd", [1, 20_000])
@pytest.mark.parametrize("distance", [0, 3, 4])
def test_links_connect_all_close_fingerprints(spark, distance, crowd):
    rng = random.Random(distance)
    values = {rng.getrandbits(64) - (1 << 63) for _ in range(20)} | {0, -1}
    for value in list(values):
        for _ in range(3):
            for bit in rng.sample(range(63), rng.randint(1, 5)):
                value ^= 1 << bit
            values.add(value)
    links = simhash.close_pairs(spark.createDataFrame([(v,) for v in values], "fingerprint bigint"), distance, crowd=crowd)
    found = {r.node: r.root for r in connected_components(links).collect()}
    expected = _roots(sorted(values), lambda a, b: ((a ^ b) % (1 << 64)).bit_count() <= distance)
    assert {v: found.get(v, v) for v in values} == expected


def test_components_of_a_chain_and_of_nothing(spark):
    chain = spark.createDataFrame([(i + 1, i) for i in range(100)] + [(7, 7), (None, 3)], "a bigint, b bigint")
    assert {(r.node, r.root) for r in connected_components(chain).collect()} == {(i, 0) for i in range(101)}
    assert connected_components(chain.where("a < 0")).count() == 0


def test_near_duplicates_on_odd_rows(odd_docs, no_docs):
    groups = {r.doc_id: r.component_id for r in simhash.near_duplicates(odd_docs, 4, 4).collect()}
    assert groups == {1: 1, 2: 1, 5: 1, 3: 3, 4: 4}
    assert simhash.near_duplicates(no_docs, 4, 4).count() == 0


def test_boilerplate_goes_by_share_of_a_sites_pages(spark):
    rows = [(i, f"menu\nown {i}\n menu \r\n\n" + ("rare" if i < 1 else "")) for i in range(10)]
    docs = spark.createDataFrame([(i, "a", t) for i, t in rows] + [(20, "b", "menu"), (21, None, "menu"), (22, "a", None)], "doc_id int, source string, text string")
    found = {r.doc_id: (r.text, r.gone) for r in lines.drop_boilerplate(docs, dropped="gone").collect()}
    assert found[0] == ("own 0\n\nrare", 2) and found[3] == ("own 3\n\n", 2)
    assert found[20] == ("menu", 0) and found[21] == ("menu", 0) and found[22] == (None, 0)


def test_every_site_loses_its_boilerplate_and_keeps_copied_text(spark):
    rng = random.Random(3)
    rows = []
    for site in range(20):
        menu, copied = set(rng.sample(range(500), 40 + site)), set(rng.sample(range(500), 24))
        rows += [(f"s{site}", "\n".join([f"own {site} {i}", *["menu"] * (i in menu), *["copied"] * (i in copied)])) for i in range(500)]
    left = lines.drop_boilerplate(spark.createDataFrame(rows, "source string, text string")).select(F.explode(F.split("text", "\n")).alias("line"))
    counts = {r.line: r["count"] for r in left.groupBy(F.split("line", " ")[0].alias("line")).count().collect()}
    assert counts == {"own": 10_000, "copied": 480}


def test_line_removal_keeps_odd_rows(odd_docs, no_docs):
    cleaned = lines.drop_boilerplate(odd_docs)
    assert cleaned.columns[:4] == odd_docs.columns[:4] and cleaned.count() == len(ODD)
    assert lines.drop_boilerplate(no_docs).count() == 0


def _shares(sizes, weights, times):
    """Targets by sharing out again and again."""
    target, open_ = dict.fromkeys(sizes, 0.0), set(sizes)
    left = sum(sizes.values())
    while open_:
        share = {s: left * weights[s] / sum(weights[o] for o in open_) for s in open_}
        full = {s for s in open_ if share[s] >= times * sizes[s]}
        if not full:
            return target | share
        for s in full:
            target[s] = times * sizes[s]
            left -= target[s]
        open_ -= full
    return target


def test_mix_meets_its_targets(spark):
    rng = random.Random(5)
    rows = [(i, rng.choice(["a", "b", "c", None, "tiny"] if i % 40 == 0 else ["a", "b", None]), "w " * rng.randint(0, 40)) for i in range(800)]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, text string")
    weights = {"a": 1, "b": 2, "c": 5, "tiny": 2, None: 1}
    table = spark.createDataFrame([(s, w * 1.5, w * 0.5) for s, w in weights.items()], "source string, start_weight double, end_weight double")
    plan = mixing.mix(docs, table).toPandas()
    sizes = {s: sum(len(t.split()) for _, o, t in rows if o == s) for s in weights}
    expected = _shares(sizes, weights, 3)
    assert len(plan) == len(rows) and (plan.taken <= 3 * plan["size"]).all()
    for source, group in plan.groupby(plan.source.fillna("-")):
        source = None if source == "-" else source
        assert group.target.iloc[0] == pytest.approx(expected[source])
        assert group.taken.sum() == pytest.approx(expected[source], rel=0.02, abs=5)
    moments = np.concatenate(plan.positions.values)
    assert moments.min() >= 0 and moments.max() <= 1 and np.median(moments) < 0.5
    assert mixing.mix(docs, table).toPandas().sort_values("doc_id").taken.tolist() == plan.sort_values("doc_id").taken.tolist()


def test_mix_is_sorted_by_moment(spark):
    rng = random.Random(6)
    rows = [(i, rng.choice(["a", "b", None]), "w " * rng.randint(0, 40)) for i in range(500)]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, text string")
    table = spark.createDataFrame([("a", 6.0, 4.0), ("b", 2.0, 2.0), (None, 0.5, 1.5)], "source string, start_weight double, end_weight double")
    plan = mixing.mix(docs, table).collect()
    order = sorted((place, moment, r.doc_id) for r in plan for place, moment in zip(r.places, r.positions, strict=True))
    assert [place for place, _, _ in order] == list(range(len(order)))
    assert [x[1:] for x in order] == sorted(x[1:] for x in order)
    assert all(r.taken == len(r.places) * r.size for r in plan) and len(plan) == len(rows)


def test_short_documents_fill_the_place_of_a_long_one(spark):
    rows = [(i, "a", "w " * 100) for i in range(300)] + [(300, "a", "w " * 20_000)] + [(1000 + i, "b", "w " * 100) for i in range(500)]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, text string")
    table = spark.createDataFrame([("a", 15.0, 15.0), ("b", 85.0, 85.0)], "source string, start_weight double, end_weight double")
    for seed in range(3):
        plan = mixing.mix(docs, table, seed=seed).where("source = 'a'").toPandas()
        assert plan.target.iloc[0] == pytest.approx(15_000) and plan.taken.sum() == 15_000
        moments = np.sort(np.concatenate(plan.positions.values))
        assert np.abs(moments - np.linspace(0, 1, len(moments))).max() < 0.15


def test_mix_on_odd_rows(spark, odd_docs, no_docs):
    table = spark.createDataFrame([("a", 1.0, 1.0)], "source string, start_weight double, end_weight double")
    plan = mixing.mix(odd_docs, table).collect()
    assert len(plan) == len(ODD) and all(r.taken == 0 for r in plan if r.source is None)
    assert mixing.mix(no_docs, table).count() == 0


def test_numbers_follow_the_order(spark):
    rows = mixing.numbered(spark.range(1000).withColumn("k", F.xxhash64("id")), F.col("k")).orderBy("number").collect()
    assert [r.number for r in rows] == list(range(1000)) and [r.k for r in rows] == sorted(r.k for r in rows)


def test_packing_keeps_every_token_once(spark, odd_docs, no_docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(queries.tokenizer_path())
    extra = spark.createDataFrame([(9, "Don't <|endoftext|> Σ ½ «Ab»\x85x naïve—yes ÉTÉ'S 42 日本"), (10, "short")], "doc_id bigint, text string")
    docs = odd_docs.select("doc_id", "text").union(extra)
    pieces = packing.pack(docs, queries.tokenizer_path(), window=64).toPandas()
    texts = {r.doc_id: r.text for r in docs.collect()}
    for doc_id, own in pieces[pieces.doc_id != 4].groupby("doc_id"):
        ids = np.frombuffer(b"".join(own.sort_values("start").ids), "<u4").tolist()
        assert ids == [*tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids, 1]
    pieces = pieces.sort_values(["sequence_id", "offset"])
    lengths = pieces.groupby("sequence_id").length
    assert (pieces.offset == lengths.cumsum() - pieces.length).all()
    assert sorted(lengths.sum())[1:] == [64] * (pieces.sequence_id.nunique() - 1)
    assert packing.pack(no_docs, queries.tokenizer_path()).count() == 0


def test_packing_puts_related_documents_together():
    """Two made-up topics; the seed's sequence is filled from its own."""
    ids = [np.array([t, t + 1, t + 2, 50 + i], "<u4") for i, t in enumerate([1, 20, 1, 20, 1, 20])]
    packer = packing._Packer(12, 0)
    packer.pack(list(range(6)), ids, packing.Shard(ids, np.ones(100, np.float32), 4.0))
    assert [r[0] for r in packer.rows] == [0, 2, 4, 1, 3, 5]


def test_plain_identifiers_equal_the_patterns():
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    address = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    rng = random.Random(2)
    for _ in range(5000):
        text = "".join(rng.choices("a.@12-+ b", k=rng.randint(1, 30)))
        found = identifiers.plain_identifiers(text)
        assert found["email"] == [m.span() for m in email.finditer(text)]
        assert found["ip"] == [m.span() for m in address.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))]


@pytest.mark.parametrize(
    "kind, text",  # all made up for the test
    [
        ("email", "jane (at) example (dot) org"), ("email", "jane.doe at mail dot example dot org"), ("email", "jоhn@exаmple.com"), ("email", "j​ane@example.com"),
        ("email", "jane at example.com"), ("email", "jane_at_example.com"), ("email", "jane @example.com"), ("email", "jane@example_dot_com"), ("email", "jane@example punto com"),
        ("phone", "plus 49 170 1234567"), ("phone", "+49 170 one 234567"), ("phone", "+49 17O 1234567"), ("phone", "+49 1l0 1234567"), ("ip", "192.168.one.20"),
        ("phone", "plus one five five five one two three four five six seven"), ("card", "４１１１ １１１１ １１１１ １１１１"), ("ip", "192[.]168[.]0[.]1"), ("ip", "192 dot 168 dot 1 dot 20"),
    ],
)
def test_disguised_identifiers_are_found_in_place(kind, text):
    whole = f"Write to {text} today"
    found = identifiers.disguised_identifiers(whole, identifiers.plain_identifiers(whole))
    assert [whole[a:b] for a, b in found[kind]] == [text] and sum(map(len, found.values())) == 1


def test_skipped_texts_hide_nothing(monkeypatch):
    """Texts of made-up pieces that are not normalised have no identifiers when they are."""
    pieces = "jane example com at dot plus one five un fünf punto 192 4111 1 49 170 1234567 5O l1 @ . , - _ ( ) [ ] + _at_ _dot_ AT home".split() + [" "] * 16 + [".", "@"] * 2
    rng = random.Random(4)
    texts = ["".join(rng.choices(pieces, k=rng.randint(3, 20))) for _ in range(20_000)]
    skipped = [t for t in texts if not identifiers._may_hide(t)]
    monkeypatch.setattr(identifiers, "_may_hide", lambda text: True)
    assert len(skipped) > 1000
    assert not any(any(identifiers.disguised_identifiers(t, identifiers.plain_identifiers(t)).values()) for t in skipped)


def test_identifiers_leave_ordinary_text_alone(odd_docs, no_docs):
    text = "Meet me at home. Look at this: one or two dots, three at most. Version 1.2.3 costs 4,000."
    assert not any(identifiers.disguised_identifiers(text, identifiers.plain_identifiers(text)).values())
    assert all(not r.plain and not r.disguised for r in identifiers.find_identifiers(odd_docs).collect())
    assert identifiers.find_identifiers(no_docs).count() == 0
