"""Voting quality rules: traits against plain counts, and verdicts on made-up good and bad texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from storylens.llm import queries, weak_rules


def _plain(text):
    """Words, code points in words, symbols, repeated lines and words in repeated windows."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def _texts():
    rng = random.Random(2)
    signs = ["a", "b", "c", "é", "\x85", " ", "日本", "#", "|", "a.", "B!"]
    texts = ["".join(rng.choice(signs) + rng.choice([" ", " ", "\n", "\t", "\r\n", "\x0b", ""]) for _ in range(rng.randint(0, 80))) for _ in range(300)]
    return texts + ["", " \n ", "x", "a b c d e", "a b c d e a b c d e", "a " * 9, "same\nsame\n same\n\n"]


def test_traits_equal_plain_counts():
    for text in _texts():
        assert weak_rules.traits(text.encode())[:5] == _plain(text), text


@pytest.fixture(scope="module")
def corpus():
    """Texts made up for the test: prose, and four kinds of junk."""
    rng = random.Random(6)
    vocabulary = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 8))) for _ in range(3000)]

    def prose():
        return " ".join(" ".join(rng.choices(vocabulary, k=rng.randint(6, 14))).capitalize() + "." for _ in range(rng.randint(4, 20)))

    junk = [
        lambda: re.sub(r" ", lambda _: rng.choice(["%% ", "## "]), prose()),
        lambda: " | ".join(rng.choices(vocabulary, k=80)),
        lambda: " ".join([f"{' '.join(rng.choices(vocabulary, k=6)).upper()}!!"] * 12),
        lambda: " ".join([rng.choice(vocabulary)] * 100),
    ]
    return [(i, prose(), 1) if i % 6 else (i, junk[i // 6 % 4](), 0) for i in range(1200)]


def test_votes_tell_good_from_bad(spark, corpus):
    docs = spark.createDataFrame(corpus, "doc_id bigint, text string, good int").repartition(3)
    found = {r.doc_id: r for r in weak_rules.judged(docs).collect()}
    assert len(found) == len(corpus)
    kept = [[found[i].good for i, _, good in corpus if good == kind] for kind in (0, 1)]
    assert np.mean(kept[1]) > 0.98 and np.mean(kept[0]) < 0.05


def test_a_rule_that_misfires_is_outvoted():
    """Two rules agree; a third one objects to one text in ten, good or bad."""
    rng = np.random.default_rng(3)
    good = rng.random(5000) < 0.8
    votes = np.stack([np.where(good, 1, -1), np.where(good, 0, -1), np.where(rng.random(5000) < 0.1, -1, 0)], axis=1)
    patterns, place, counts = np.unique(votes, axis=0, return_inverse=True, return_counts=True)
    found = weak_rules.good_probability(patterns, counts)[place.ravel()] >= 0.5
    assert (found == good).all()


def test_odd_rows(spark, tmp_path):
    rows = [(None, None), (None, ""), (5, "One short text."), (5, "One short text."), (6, "word " * 200_000)]
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in rows], "doc_id bigint, text string, n_words int, pattern int")
    found = sorted((r.doc_id or 0, r.n_words, r.n_repeat_words) for r in weak_rules.judged(docs).collect())
    assert found == [(0, 0, 0), (0, 0, 0), (5, 3, 0), (5, 3, 0), (6, 200_000, 200_000)]
    assert weak_rules.judged(docs.limit(0)).count() == 0
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert {(r.n_words, r.base_failed, r.kept) for r in queries.rule_verdicts(spark, str(tmp_path)).collect()} == {(n, True, False) for n in (0, 3, 200_000)}
