"""Conversation repair against a search through all edits.  The chat turns are made up for the test."""

from __future__ import annotations

import hashlib
import heapq
import random
import re
from itertools import product

from storylens.llm import turn_repair
from storylens.llm.turn_repair import CUT_OFF, INITIALS, UNFIT

FORM = re.compile(r"(s?(ua)+)?")


def _cheapest(turns):
    """The least (cost, audit) over all edits; ``turns`` are (initial, fault)."""
    heap, done = [(0, "", 0, "")], set()
    while heap:
        cost, audit, at, initials = heapq.heappop(heap)
        if at == len(turns) and FORM.fullmatch(initials):
            return cost, audit
        key = (at, initials[-1:], initials == "", len(initials) > 1 or None)
        if (key, cost, audit) in done:
            continue
        done.add((key, cost, audit))

        def push(more, edit, to, added):
            text = initials + added
            if re.fullmatch(r"s?(ua)*u?", text):
                heapq.heappush(heap, (cost + more, audit + edit, to, text))

        for role in "ua":
            if cost < 40:
                push(5, "I", at, role)
        if at < len(turns):
            initial, fault = turns[at]
            push(2, "D", at + 1, "")
            if fault != UNFIT:
                extra = 5 if fault == CUT_OFF else 0
                push(extra, "K", at + 1, initial)
                for role in "ua":
                    push(extra + 1, "R", at + 1, role)


def test_every_short_conversation_gets_the_cheapest_repair():
    kinds = [(i, f) for i in INITIALS for f in (0, CUT_OFF)] + [("u", UNFIT)]
    signs = {kind: f"{INITIALS.index(kind[0]) + kind[1]:x}" for kind in kinds}
    cases = [c for n in (1, 2, 3) for c in product(kinds, repeat=n)]
    rng = random.Random(1)
    cases += [tuple(rng.choices(kinds, k=rng.randint(4, 9))) for _ in range(150)]
    for turns in cases:
        assert turn_repair.cheapest(turn_repair.parsed("".join(map(signs.get, turns)))) == _cheapest(turns), turns


def test_any_cut_gives_the_same_cells():
    signs = "0121562a92135401"
    whole = turn_repair.parsed(signs)
    for cut in range(1, len(signs)):
        assert turn_repair.joined(turn_repair.parsed(signs[:cut]), turn_repair.parsed(signs[cut:])) == whole


TURNS = "conv_id bigint, turn bigint, role string, text string, extra int"
ROWS = [
    (1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello!"),
    (2, 0, "user", "One."), (2, 1, "user", "One."), (2, 4, "assistant", "cut off"), (2, 5, "assistant", " \n"), (2, None, "user", None),
    (3, 3, "assistant", "Alone?"),
    (4, 0, "tool", "x."), (4, 0, "tool", "x."), (4, 1, None, "y."),
    (None, 0, "user", "Who?"), (None, 1, "assistant", "Me."),
]


def _result(spark, rows):
    turns = spark.createDataFrame([(*r, 1) for r in rows], TURNS).repartition(3)
    repairs = turn_repair.find_repairs(turns)
    repaired = turn_repair.repaired_turns(turns, repairs)
    return {r.conv_id: tuple(r)[1:] for r in repairs.collect()}, repaired.collect(), {r.conv_id: r.sha256 for r in turn_repair.text_digests(repaired).collect()}


def test_faults_and_repairs_of_odd_conversations(spark):
    repairs, turns, digests = _result(spark, ROWS)
    # gaps, blank, duplicate, truncated, illegal, cost, audit
    assert repairs == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (2, 2, 1, 1, 3, 10, "DDDDD"),
        3: (0, 0, 0, 0, 0, 2, "D"),
        4: (0, 0, 1, 0, 2, 4, "RDR"),
        None: (0, 0, 0, 0, 0, 0, "KK"),
    }
    assert sorted((r.place, r.role, r.text, r.edit) for r in turns if r.conv_id == 4) == [(0, "user", "x.", "R"), (1, "assistant", "y.", "R")]
    assert set(digests) == {1, 4, None}
    assert digests[1] == hashlib.sha256(b"system:Be kind.\nuser:Hi.\nassistant:Hello!").hexdigest()
    assert _result(spark, []) == ({}, [], {})


def test_a_long_conversation_is_parsed_in_spans(spark, monkeypatch):
    monkeypatch.setattr(turn_repair, "SPAN", 7)
    rng = random.Random(3)
    rows = [(9, i, rng.choice(["user", "assistant"]), f"{i} is said{rng.choice(['.', '.', '!', ''])}") for i in range(600)]
    repairs, turns, _ = _result(spark, rows)
    signs = "".join(f"{INITIALS.index(role[0]) + (0 if text[-1] in '.!' else CUT_OFF):x}" for _, _, role, text in rows)
    assert repairs[9][-2:] == turn_repair.cheapest(turn_repair.parsed(signs))
    turns.sort(key=lambda r: r.place)
    assert FORM.fullmatch("".join(r.role[0] for r in turns)) and [r.place for r in turns] == list(range(len(turns)))
    texts = [r.text for r in turns if r.edit != "I"]
    assert texts == [text for (_, _, _, text), edit in zip(rows, repairs[9][-1].replace("I", "")) if edit != "D"]
