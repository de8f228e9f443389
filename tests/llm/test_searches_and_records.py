"""Vector searches, web archives and chat formatting against brute force and round trips."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from storylens.llm import archives, chat, exact_search, neighbours
from storylens.llm.storage import shared_folder

VECTORS = "id bigint, vector array<float>"
ODD = [(100, None), (120, [0.0] * 4), (140, [1.0, None, 0.0, 0.0]), (160, [float("nan")] * 4), (180, [float("inf")] * 4)]


@pytest.fixture(scope="module")
def points():
    rng = np.random.default_rng(1)
    rows = rng.normal(size=(90, 4)).round(2).astype(np.float32)
    rows[40:70] = rows[0]  # many copies of one vector
    return rows


def _expected(rows, ids, every, k):
    rows = rows.astype(np.float64)
    out = []
    for q in [i for i in ids if i % every == 0]:
        scores = [(-sum(float(a) * float(b) for a, b in zip(rows[q], rows[i])), i) for i in ids if i != q]
        out += [(q, n + 1, i, -s) for n, (s, i) in enumerate(sorted(scores)[:k])]
    return out


def test_exact_search_equals_brute_force(spark, points):
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(points)] + ODD, VECTORS)
    usable = table.where(exact_search.usable(F.col("vector")) & (F.col("id") < 100))
    scaled = usable.withColumn("vector", exact_search.quantised(F.col("vector"), 256))
    found = exact_search.exact_top(scaled, F.col("id") % 10 == 0, 5).orderBy("query_id", "rank").collect()
    assert [tuple(r) for r in found] == _expected(np.floor(256 * points.astype(np.float64)), range(90), 10, 5)
    assert exact_search.exact_top(scaled.where("id < 3"), F.col("id") == 0, 5).count() == 2
    assert exact_search.exact_top(scaled.where("id < 0"), F.col("id") == 0, 5).count() == 0


def test_neighbours_of_few_vectors_are_exact(spark, points):
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(points)] + ODD, VECTORS)
    found = neighbours.nearest_neighbours(table, F.col("id") % 20 == 0, 7).orderBy("query_id", "rank").collect()
    assert [tuple(r) for r in found] == _expected(points, range(90), 20, 7)
    assert neighbours.nearest_neighbours(table.where("id >= 100"), F.col("id") % 20 == 0, 7).count() == 0


def test_neighbours_over_many_lists_reach_their_recall(spark):
    rng = np.random.default_rng(2)
    rows = (rng.normal(size=(12, 16))[rng.integers(0, 12, 3000)] + 0.4 * rng.normal(size=(3000, 16))).astype(np.float32)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rows)], VECTORS)
    found = neighbours.nearest_neighbours(table, F.col("id") % 100 == 0, 10, neighbours.Settings(list_rows=50)).toPandas()
    hits = 0
    for q, own in found.groupby("query_id"):
        scores = rows @ rows[q]
        scores[q] = -np.inf
        hits += len(set(own.vec_id) & set(np.argsort(-scores)[:10].tolist()))
    assert len(found) == 300 and hits / 300 >= 0.9


PAGES = [(1, "http://a.example/x y\n", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "u", None), (4, "u", ""), (5, "u", "z" * 300_000), (6, "u", "<b>WARC/1.0</b>")]


@pytest.mark.parametrize("range_bytes", [97, 1 << 20])
def test_archives_give_back_what_was_written(spark, range_bytes):
    pages = spark.createDataFrame(PAGES, "page_id bigint, url string, html string").repartition(2)
    to = shared_folder(spark, "warc")
    found = {r.page_id: r for r in archives.read_archives(archives.write_archives(pages, to), to, range_bytes).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in found.items()} == {
        1: ("revisit", 2), 2: ("response", None), 3: ("revisit", 4), 4: ("response", None), 5: ("response", None), 6: ("response", None),
    }
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        row = found[page_id]
        assert row.payload_bytes == len(payload) and row.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert row.payload is None if row.record_type == "revisit" else bytes(row.payload) == payload


def test_repeated_pages_have_one_response(spark):
    rows = [(7, "u", "same", 1), (7, "u", "same", 1), (3, "v", "same", 1), (None, "w", "same", 1), (None, None, "x", 1), (None, None, "x", 1)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string, row int").repartition(3)
    to = shared_folder(spark, "warc")
    found = sorted((r.page_id or 0, r.record_type, r.refers_to or 0) for r in archives.read_archives(archives.write_archives(pages, to), to).collect())
    kinds = [(page_id, kind) for page_id, kind, _ in found]
    assert kinds == [(0, "response"), (0, "revisit"), (0, "revisit"), (3, "revisit"), (7, "response"), (7, "revisit")]
    assert sorted(r[2] for r in found if r[1] == "revisit") == [0, 7, 7, 7]


def test_stores_have_arrows_names():
    assert [archives.arrow_uri(u) for u in ("s3a://bucket/a", "s3://bucket/a", "/a/s3a://", "gs://b")] == ["s3://bucket/a", "s3://bucket/a", "/a/s3a://", "gs://b"]


def test_archives_of_no_pages(spark):
    to = shared_folder(spark, "warc")
    none = spark.createDataFrame([], "page_id bigint, url string, html string")
    assert archives.read_archives(archives.write_archives(none, to), to).count() == 0


def test_magic_bytes_inside_a_record_start_no_record():
    inner = gzip.compress(b"not a record") + gzip.compress(b"WARC/1.0\r\nfake: 1\r\n\r\n")
    data = b"".join(gzip.compress(b"WARC/1.0\r\nx: %d\r\n\r\n" % i + inner, 0) for i in range(5))
    found = [m for at in range(0, len(data), 50) for m in archives.members(io.BytesIO(data), at, min(at + 50, len(data)), len(data))]
    assert [m[:13] for m in found] == [b"WARC/1.0\r\nx: " for _ in range(5)]


SCHEMA = {"type": "object", "properties": {"n": {"type": "integer", "minimum": 1}, "of": {"type": "array", "items": {"type": "string"}}}, "required": ["n"], "additionalProperties": False}
CALLS = "array<struct<call_id:string,name:string,arguments:string>>"


def test_calls_get_their_results_in_order(spark):
    """The chat turns are made up for the test."""
    calls = [("b", "t", '{"n": {"$ref": "a"}}'), ("a", "t", '{"n": 2.0, "of": ["é"]}'), ("c", "t", '{"n": 0, "z": 1}'), ("d", "u", "{"), (None, "t", None)]
    rows = [
        (1, 0, "user", "hi", None, None), (1, 1, "assistant", None, calls, None), (1, 2, "tool", "two", None, "a"), (1, 3, "tool", "late", None, "a"),
        (1, 4, "tool", "stray", None, "q"), (2, 0, "tool", "other chat", None, "b"), (None, None, None, None, None, None),
    ]
    table = spark.createDataFrame(rows, f"conv_id bigint, turn bigint, role string, text string, tool_calls {CALLS}, call_id string")
    found = {(r.conv_id, r.turn): r for r in chat.format_chats(table, {"t": SCHEMA}).collect()}
    assert set(found) == {(1, 0), (1, 1), (1, 4), (2, 0), (None, None)}
    row = found[1, 1]
    own = json.loads(row.message)["tool_calls"]
    assert row.calls == 5 and [c["id"] for c in own] == ["a", "c", "d", None, "b"]
    assert own[0]["result"] == "two" and own[0]["errors"] == ["several results"]
    assert own[1]["errors"] == ["no result", "arguments.n: below 1", "arguments.z: unknown"]
    assert '"arguments":{"n":2,"of":["é"]}' in row.message
    assert found[1, 0].message == '{"content":"hi","role":"user"}'


def test_no_result_is_lost(spark):
    """The chat turns are made up for the test."""
    call = [("a", "t", '{"n": 1}')]
    rows = [
        (1, 1, "assistant", None, call, None), (1, 2, "tool", "first", None, "a"), (1, 3, "tool", "more", None, "a"), (1, 4, "assistant", None, call, None), (1, 5, "tool", "second", None, "a"),
        (2, 1, "assistant", "x", call, None), (2, 1, "assistant", "y", call, None), (2, 1, "tool", "of x", None, "a"), (2, 1, "tool", "of y", None, "a"),
    ]
    table = spark.createDataFrame(rows, f"conv_id bigint, turn bigint, role string, text string, tool_calls {CALLS}, call_id string")
    found = {}
    for row in chat.format_chats(table, {"t": SCHEMA}).collect():
        message = json.loads(row.message)
        own = message["tool_calls"][0]
        found[row.conv_id, row.turn, message["content"]] = (own["result"], own.get("further_results"), own["errors"])
    assert found == {
        (1, 1, None): ("first", ["more"], ["several results"]), (1, 4, None): ("second", None, []),
        (2, 1, "x"): ("of x", None, []), (2, 1, "y"): ("of y", None, []),
    }


def test_order_and_circles():
    assert chat.in_dependency_order({"a": {"b"}, "b": {"c"}, "c": set()}) == (["c", "b", "a"], set())
    order, stuck = chat.in_dependency_order({"a": {"b"}, "b": {"a"}, "c": {"a"}, "d": {"elsewhere"}})
    assert order == ["d", "a", "b", "c"] and stuck == {"a", "b", "c"}


@pytest.mark.parametrize("shape", ["log-normal lengths", "one very long vector", "many equal vectors"])
def test_neighbours_of_unlike_lengths(spark, shape):
    rng = np.random.default_rng(5)
    rows = rng.normal(size=(6000, 16))
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    if shape == "log-normal lengths":
        rows *= rng.lognormal(0, 0.7, (6000, 1))
    elif shape == "one very long vector":
        rows[17] *= 1000
    else:
        rows[1000:5000] = rows[0]
    rows = rows.astype(np.float32)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rows)], VECTORS)
    found = neighbours.nearest_neighbours(table, F.col("id") % 100 == 0, 10, neighbours.Settings(list_rows=50)).toPandas()
    hits = 0
    for q, own in found.groupby("query_id"):
        scores = rows.astype(np.float64) @ rows[q]
        scores[q] = -np.inf
        hits += (own.score >= np.sort(scores)[-10] - 1e-9).sum()
    assert len(found) == 600 and hits / 600 >= 0.9
