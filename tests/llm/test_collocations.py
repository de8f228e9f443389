"""Phrases against a count of every phrase in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from storylens.llm import collocations

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _pieces(text):
    return [re.findall(r"[^ \t]+", piece) for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER))]


def _counts(docs, longest=5):
    counts, totals = Counter(), Counter()
    for lang, text in docs:
        for words in _pieces(text):
            totals[lang or "und"] += len(words)
            counts.update((lang or "und", " ".join(words[i : i + n])) for n in range(1, longest + 1) for i in range(len(words) - n + 1))
    return counts, totals


def _ranked(docs, least, top):
    counts, totals = _counts(docs)
    frequent = {key: n for key, n in counts.items() if n >= least}
    found = {}
    for (lang, phrase), a in frequent.items():
        words = phrase.split(" ")
        if len(words) == 1 or any(o != phrase and n == a and where == lang and f" {phrase} " in f" {o} " for (where, o), n in frequent.items() if n == a):
            continue
        n, cuts = totals[lang], []
        for k in range(1, len(words)):
            left, right = counts[lang, " ".join(words[:k])], counts[lang, " ".join(words[k:])]
            cuts.append((1000 * a * n // (left * right), k, left, right))
        score, _, left, right = min(cuts)
        found.setdefault(lang, []).append((-score, -a, phrase.encode(), left, right, n))
    return {(lang, i + 1, p.decode(), -a, left, right, n, -score) for lang, own in found.items() for i, (score, a, p, left, right, n) in enumerate(sorted(own)[:top])}


@pytest.fixture(scope="module")
def docs():
    rng = random.Random(4)
    names = ["New", "york", "City", "a", "a", "the", "of", "é", "İx", "\x1cz", "w7", "w8"]
    rows = [(rng.choice(["en", "fr", None]), "".join(rng.choice(names) + rng.choice([" ", " ", " ", "\t", "  ", ". ", ",", "\n"]) for _ in range(rng.randint(1, 60)))) for _ in range(300)]
    copied = "One passage stands word for word in many texts"
    return rows + [("en", copied)] * 40 + [("und", "a a a a a a a"), ("en", None), (None, ""), ("fr", " ,\n")]


def _table(spark, rows):
    return spark.createDataFrame([(lang, text, 1) for lang, text in rows], "lang string, text string, phrase int").repartition(4)


@pytest.mark.parametrize("block", [50, 1_000_000])
def test_equals_a_plain_count(spark, docs, monkeypatch, block):
    monkeypatch.setattr(collocations, "BLOCK_WORDS", block)
    found = {tuple(r) for r in collocations.collocations(_table(spark, docs), min_count=20, top=50).collect()}
    assert found == _ranked(docs, 20, 50)


@pytest.mark.parametrize("sample, slack", [(0.0, 0.4), (0.05, 3.0), (1.0, 1.0)])
def test_a_bad_sample_costs_passes_but_no_phrase(spark, docs, monkeypatch, sample, slack):
    monkeypatch.setattr(collocations, "SLACK", slack)
    counts, totals = _counts(docs)
    expected = {(lang, phrase, n) for (lang, phrase), n in counts.items() if n >= 20} | {(lang, "", n) for lang, n in totals.items()}
    found = collocations.frequent_phrases(_table(spark, docs), min_count=20, sample=sample).select("lang", "phrase", "n").collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_crowded_bitmap_changes_nothing(spark, docs, monkeypatch):
    monkeypatch.setattr(collocations, "BITS", 64)
    assert {tuple(r) for r in collocations.collocations(_table(spark, docs), min_count=20, top=50).collect()} == _ranked(docs, 20, 50)


def test_no_documents(spark):
    assert collocations.collocations(_table(spark, [])).count() == 0
