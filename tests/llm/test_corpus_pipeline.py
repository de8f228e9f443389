"""Stages of the corpus pipeline on small rows."""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline


def _text(i):
    return " ".join(f"w{i}x{n}" for n in range(50))


def test_rows_without_or_with_repeated_ids_are_kept_once(spark):
    rows = [(None, _text(1), "a"), (None, _text(2), "a"), (5, _text(3), "a"), (5, _text(3), "a"), (7, _text(3), "a"), (None, _text(3), "a"), (8, _text(4), "a"), (8, _text(5), "a")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    kept = corpus_pipeline.keep_one_of_each(spark, docs, "")
    expected = Counter([(None, _text(1)), (None, _text(2)), (5, _text(3)), (8, _text(4)), (8, _text(5))])
    assert kept.columns == docs.columns and Counter((r.doc_id, r.text) for r in kept.collect()) == expected
    # a single source is taken once, row by row
    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    assert mixed.columns[:3] == docs.columns and Counter((r.doc_id, r.text) for r in mixed.collect()) == Counter((i, t) for i, t, _ in rows)


def test_sequences_follow_the_training_order(spark):
    """Two topics in turn, and each document taken twice, early and late."""
    rows = [(i, " ".join(f"{'sun' if i % 2 else 'rain'} w{i}x{n}" for n in range(20)), (i + 640 * again) / 1280) for i in range(640) for again in (0, 1)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, position double")
    pieces = corpus_pipeline.pack_sequences(spark, docs, "").where("start = 0").orderBy("sequence_id", "offset").collect()
    places: dict[int, list[int]] = {}
    for place, piece in enumerate(pieces):
        places.setdefault(piece.doc_id, []).append(place)
    assert len(pieces) == 1280
    assert all(abs(first - i) <= 20 and abs(second - i - 640) <= 20 for i, (first, second) in places.items())


def test_each_row_is_judged_by_its_own_text(spark, tmp_path):
    """Good texts have many words, bad ones repeat one; ids are missing or repeated."""
    rng = random.Random(1)
    words = ["".join(rng.choices("abcdefghij", k=5)) for _ in range(300)]
    rows = [(i, " ".join(rng.choices(words, k=40)) if i % 2 else "buy now " * 20, i % 2) for i in range(400)]
    spark.createDataFrame(rows, "doc_id bigint, text string, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    good, bad = rows[1][1], rows[0][1]
    odd = [(None, good), (None, bad), (900, good), (900, bad), (901, None)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + odd, "doc_id bigint, text string")
    kept = corpus_pipeline.keep_good(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert {(r.doc_id, r.text) for r in kept.collect() if r.text and (r.doc_id is None or r.doc_id >= 900)} == {(None, good), (900, good)}


def test_small_sites_lose_their_boilerplate(spark):
    rows = [(i, f"line {i}\nshared by all\nend {i}" if i < 4 else f"text {i}\nsaid {i % 25}", "a") for i in range(50)]
    docs = spark.createDataFrame([(*r, len(r[1])) for r in rows], "doc_id bigint, text string, source string, n_chars bigint")
    found = {r.doc_id: r for r in corpus_pipeline.strip_boilerplate(spark, docs, "").collect()}
    assert found[0].text == "line 0\nend 0" and found[0].n_chars == 12
    assert all(found[i].text == text for i, text, _ in rows if i >= 4)
