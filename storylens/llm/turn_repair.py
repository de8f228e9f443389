"""Cheapest repair of damaged conversations by weighted interval parsing.

A conversation is well formed if its role initials read ``(s?(ua)+)?``: perhaps a
system turn, then user and assistant in turn.  Turns can be kept, given another
role, deleted, or inserted, each at a price, and the cheapest way wins.

The grammar is in Chomsky normal form.  Its symbols are pairs ``[p,q]`` of places in
a well-formed conversation: ``[p,q]`` derives what leads from ``p`` to ``q``, so the
rules are ``[p,q] -> [p,r] [r,q]`` and one for each edit of a single turn.  A cell
holds, for a span of turns and a symbol, the least (cost, audit), where the audit
spells the edits.  Any cut of a span gives the same cell, because both sides may
meet in every place ``r``.  So each span is combined once, from its two halves,
bottom-up by length, and the spans of a very long conversation are parsed in
parallel.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storylens.llm.storage import stored

#: Where a well-formed conversation can stand (0: nothing yet) and where an initial leads from there.
MOVES = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
COMPLETE = (0, 3)
ROLES = {"u": "user", "a": "assistant"}
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
#: A turn as one sign: the place of its initial in ``INITIALS`` (the last one stands for all others), and its fault.
INITIALS, SOUND, CUT_OFF, UNFIT = "sua?", 0, 4, 8
#: Turns that are parsed as one span before spans of a conversation meet.
SPAN = 4_096

Cells = dict[tuple[int, int], tuple[int, str]]
CELLS = "array<struct<begin:int,finish:int,cost:bigint,audit:string>>"
WORD = r"[^\x20\x09-\x0D]"


def joined(left: Cells, right: Cells) -> Cells:
    """The cells of two neighbouring spans together."""
    found: Cells = {}
    for (p, r), (cost, audit) in left.items():
        for (s, q), (more, rest) in right.items():
            if r == s:
                way = (cost + more, audit + rest)
                found[p, q] = min(found.get((p, q), way), way)
    return found


def _insertions() -> Cells:
    """The closure of insertions: how turns made up on the spot lead from place to place."""
    none = {(p, p): (0, "") for p in range(4)}
    one = {(p, q): (INSERT, "I") for (p, initial), q in MOVES.items() if initial in ROLES}
    found = none
    for _ in range(3):
        longer = joined(found, one)
        found = {at: min(x[at] for x in (found, longer) if at in x) for at in found.keys() | longer.keys()}
    return found


INSERTED = _insertions()


@lru_cache(maxsize=1 << 16)
def short_span(signs: str) -> Cells:
    """The cells of a few turns; equal spans are parsed once."""
    if len(signs) > 1:
        return joined(short_span(signs[: len(signs) // 2]), short_span(signs[len(signs) // 2 :]))
    fault, initial = int(signs, 16) & 12, INITIALS[int(signs, 16) & 3]
    turn: Cells = {(p, p): (DELETE, "D") for p in range(4)}
    if fault != UNFIT:
        extra = TRUNCATED if fault == CUT_OFF else 0
        for (p, role), q in MOVES.items():
            ways = [(extra, "K")] * (role == initial) + [(extra + REROLE, "R")] * (role in ROLES)
            if ways:
                turn[p, q] = min(ways)
    return joined(joined(INSERTED, turn), INSERTED)


def parsed(signs: str) -> Cells:
    """The cells of all turns, from neighbouring spans of 8, 16, 32, ... turns."""
    spans = [short_span(signs[at : at + 8]) for at in range(0, len(signs), 8)]
    while len(spans) > 1:
        spans = [joined(*spans[at : at + 2]) if at + 1 < len(spans) else spans[at] for at in range(0, len(spans), 2)]
    return spans[0]


def cheapest(cells: Cells) -> tuple[int, str]:
    """Cost and audit of the whole; of equally cheap repairs the one whose audit sorts first."""
    return min(cells[0, end] for end in COMPLETE if (0, end) in cells)


def _illegal(signs: str) -> int:
    initials = [INITIALS[int(c, 16) & 3] for c in signs]
    return sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))


def _spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parses the sorted turns of one partition, each conversation cut into spans."""
    number = TaskContext.get().partitionId() << 32
    name, held, size = None, [], 0

    def span() -> dict:
        signs = "".join(held)
        cells = [{"begin": p, "finish": q, "cost": c, "audit": a} for (p, q), (c, a) in parsed(signs).items()]
        return {"conv_id": name, "number": number, "signs": signs, "cells": cells}

    for batch in batches:
        rows = []
        for conv_id, signs in zip(batch.column("conv_id").to_pylist(), batch.column("signs").to_pylist()):
            if held and (conv_id != name or size >= SPAN):
                rows.append(span())
                number, held, size = number + 1, [], 0
            name = conv_id
            held.append(signs)
            size += len(signs)
        kind = batch.schema.field("conv_id").type
        if rows:
            yield _span_batch(rows, kind)
    if held:
        yield _span_batch([span()], kind)


def _span_batch(rows: list[dict], kind: pa.DataType) -> pa.RecordBatch:
    cell = pa.struct([("begin", pa.int32()), ("finish", pa.int32()), ("cost", pa.int64()), ("audit", pa.string())])
    return pa.RecordBatch.from_pylist(rows, pa.schema([("conv_id", kind), ("number", pa.int64()), ("signs", pa.string()), ("cells", pa.list_(cell))]))


def _whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Joins the spans of each conversation."""
    for batch in batches:
        costs, audits, illegal = [], [], []
        for spans in batch.column("spans").to_pylist():
            cells = [{(c["begin"], c["finish"]): (c["cost"], c["audit"]) for c in s["cells"]} for s in spans]
            while len(cells) > 1:
                cells = [joined(*cells[at : at + 2]) if at + 1 < len(cells) else cells[at] for at in range(0, len(cells), 2)]
            cost, audit = cheapest(cells[0])
            costs.append(cost)
            audits.append(audit)
            illegal.append(_illegal("".join(s["signs"] for s in spans)))
        yield pa.RecordBatch.from_arrays([batch.column("conv_id"), pa.array(illegal, pa.int64()), pa.array(costs, pa.int64()), pa.array(audits, pa.string())], ["conv_id", "illegal", "cost", "audit"])


def _ordered(turns: DataFrame) -> DataFrame:
    """Turns with what orders them: turn number, role and the digest of the text."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return turns.select("conv_id", "turn", F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"), text.alias("text"), F.sha2(text, 256).alias("said"))


def find_repairs(turns: DataFrame) -> DataFrame:
    """One row a conversation: its faults, and the cheapest repair.

    ``turns`` has ``conv_id``, ``turn`` (a whole number), ``role`` and ``text``.
    Turns follow each other by number, those without one first, then by role and
    text.  A null role or text counts as empty, a null ``conv_id`` as a
    conversation of its own, and extra columns are ignored.

    ``blank`` turns have no text, ``duplicate`` ones repeat role and text of an
    earlier turn, and ``truncated`` ones don't end in ``.``, ``!`` or ``?``; the first
    of these counts.  ``gaps`` are missing turn numbers, ``illegal`` neighbours that
    no well-formed conversation has.  Blank and duplicate turns must go.
    ``audit`` has a letter for every edit in order: K(eep), R(ole), D(elete),
    I(nsert).

    Equal turns are counted before they meet, and a conversation's spans are parsed
    by many tasks.  Only its audit, a letter a turn, is ever held as a whole.
    """
    rows = _ordered(turns)
    initial = F.position(F.substring("role", 1, 1), F.lit(INITIALS[:3]))
    initial = F.when((initial > 0) & (F.col("role") != ""), initial - 1).otherwise(3)
    equal = rows.groupBy("conv_id", "turn", "role", "said").agg(
        F.count("*").alias("n"), F.first(F.col("text").rlike(WORD)).alias("speaks"), F.first(F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")).alias("ends")
    )
    earliest = equal.groupBy("conv_id", "role", "said").agg(F.min(F.struct("turn")).alias("at"))
    earliest = earliest.select(F.col("conv_id").alias("c"), F.col("at.turn").alias("t"), F.col("role").alias("r"), F.col("said").alias("s"))
    same = F.col("conv_id").eqNullSafe(F.col("c")) & F.col("turn").eqNullSafe(F.col("t")) & (F.col("role") == F.col("r")) & (F.col("said") == F.col("s"))
    told = equal.join(earliest, same, "left").withColumn("new", F.when(F.col("speaks") & F.col("s").isNotNull(), 1).otherwise(0))
    fault = F.when(F.col("new") == 0, UNFIT).when(F.col("ends"), SOUND).otherwise(CUT_OFF)
    again = F.repeat(F.lower(F.hex(initial + UNFIT)), (F.col("n") - 1).cast("int"))
    told = stored(
        told.select(
            "conv_id", "turn", "role", "said", F.concat(F.lower(F.hex(initial + fault)), again).alias("signs"),
            F.when(~F.col("speaks"), F.col("n")).otherwise(0).alias("blank"),
            F.when(F.col("speaks"), F.col("n") - F.col("new")).otherwise(0).alias("duplicate"),
            F.when(fault == CUT_OFF, 1).otherwise(0).alias("truncated"),
        ),
        "told",
    )
    kind = turns.schema["conv_id"].dataType.simpleString()
    order = ["conv_id", "turn", "role", "said"]
    spans = told.repartitionByRange(*order).sortWithinPartitions(*order).select("conv_id", "signs")
    spans = spans.mapInArrow(_spans, f"conv_id {kind}, number bigint, signs string, cells {CELLS}")
    whole = spans.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("number", "signs", "cells"))).alias("spans"))
    repairs = whole.mapInArrow(_whole, f"conv_id {kind}, illegal bigint, cost bigint, audit string")
    numbers = told.groupBy("conv_id", "turn").agg(*[F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated")])
    missing = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).cast("bigint")
    faults = numbers.groupBy(F.col("conv_id").alias("c")).agg(missing.alias("gaps"), *[F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated")])
    found = repairs.join(faults, F.col("conv_id").eqNullSafe(F.col("c")))
    return found.select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")


def repaired_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """The turns that ``repairs`` leaves: ``conv_id, place, role, text, edit``.

    A conversation's turns come in order, in one partition.  They pass as a stream
    behind the audit, so memory does not grow with their texts.
    """
    order = ["conv_id", "follows", "turn", "role", "said"]
    rows = _ordered(turns).withColumn("follows", F.lit(True)).withColumn("audit", F.lit(None).cast("string"))
    heads = repairs.select("conv_id", "audit").withColumn("follows", F.lit(False))
    stream = rows.unionByName(heads, allowMissingColumns=True).repartition("conv_id").sortWithinPartitions(*order).select("conv_id", "follows", "audit", "role", "text")

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "place", "role", "text", "edit"]
        name, audit, at, place, stands = None, "", 0, 0, 0
        out: list[tuple] = []

        def put(edit: str, role: str, text: str) -> None:
            nonlocal place, stands
            role = role if edit == "K" else ROLES["a" if stands == 2 else "u"]
            stands = MOVES[stands, role[0]]
            out.append((name, place, role, text, edit))
            place += 1

        def insert() -> None:
            nonlocal at
            while audit[at : at + 1] == "I":
                put("I", "", "")
                at += 1

        def batch_of() -> pa.RecordBatch:
            columns = zip(*out) if out else [()] * 5
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, (kind, pa.int64(), pa.string(), pa.string(), pa.string()))], names)

        kind = None
        for batch in batches:
            kind = batch.schema.field("conv_id").type
            for conv_id, follows, edits, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if not follows:
                    insert()
                    name, audit, at, place, stands = conv_id, edits, 0, 0, 0
                    continue
                insert()
                if audit[at] != "D":
                    put(audit[at], role, text)
                at += 1
            yield batch_of()
            out = []
        insert()
        if out:
            yield batch_of()

    kind = turns.schema["conv_id"].dataType.simpleString()
    return stream.mapInArrow(apply, f"conv_id {kind}, place bigint, role string, text string, edit string")


def text_digests(repaired: DataFrame) -> DataFrame:
    """``conv_id`` and ``sha256`` of its ``role:text`` lines, for the result of ``repaired_turns``."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, running, kind = None, None, None
        for batch in batches:
            kind, done = batch.schema.field("conv_id").type, []
            for conv_id, place, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "place", "role", "text"))):
                if place == 0:
                    if running:
                        done.append((name, running.hexdigest()))
                    name, running = conv_id, hashlib.sha256()
                running.update(f"{chr(10) if place else ''}{role}:{text}".encode("utf-8", "replace"))
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*done), (kind, pa.string()))], ["conv_id", "sha256"])
        if running:
            yield pa.RecordBatch.from_arrays([pa.array([name], kind), pa.array([running.hexdigest()])], ["conv_id", "sha256"])

    kind = repaired.schema["conv_id"].dataType.simpleString()
    return repaired.mapInArrow(digest, f"conv_id {kind}, sha256 string")
