"""Chat messages with their tool calls linked, ordered, checked and serialised."""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storylens.llm.storage import stored

_TYPES = {"object": dict, "array": list, "string": str, "boolean": bool, "integer": int, "number": (int, float), "null": type(None)}


def canonical(value: object) -> str:
    """JSON with sorted keys, no blanks, plain Unicode, and whole numbers without a fraction."""

    def plain(x: object) -> object:
        if isinstance(x, dict):
            return {k: plain(v) for k, v in x.items()}
        if isinstance(x, list):
            return [plain(v) for v in x]
        return int(x) if isinstance(x, float) and x.is_integer() and abs(x) < 2**53 else x

    return json.dumps(plain(value), sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False).encode("utf-8", "replace").decode()


def _reference(value: object) -> str | None:
    """The call whose result an argument stands for."""
    return value["$ref"] if isinstance(value, dict) and set(value) == {"$ref"} and isinstance(value["$ref"], str) else None


def references(value: object) -> set[str]:
    if name := _reference(value):
        return {name}
    inner = value.values() if isinstance(value, dict) else value if isinstance(value, list) else ()
    return set().union(*map(references, inner))


def violations(value: object, schema: dict, place: str = "arguments") -> list[str]:
    """Where a value departs from a JSON schema.

    Checked are type, enum, minimum, maximum, required, properties,
    additionalProperties and items.  A reference to a result passes for any
    value.
    """
    if _reference(value):
        return []
    if isinstance(value, float) and value.is_integer():
        value = int(value)
    kind = schema.get("type")
    if kind and (not isinstance(value, _TYPES[kind]) or isinstance(value, bool) and kind in ("integer", "number")):
        return [f"{place}: not {kind}"]
    found = [f"{place}: not among the allowed values"] if "enum" in schema and value not in schema["enum"] else []
    if isinstance(value, (int, float)):
        found += [f"{place}: {word} {schema[key]}" for key, word, bad in (("minimum", "below", value < schema.get("minimum", value)), ("maximum", "above", value > schema.get("maximum", value))) if bad]
    if isinstance(value, dict):
        known = schema.get("properties", {})
        found += [f"{place}.{name}: missing" for name in schema.get("required", []) if name not in value]
        for name, inner in sorted(value.items()):
            if name in known:
                found += violations(inner, known[name], f"{place}.{name}")
            elif schema.get("additionalProperties") is False:
                found.append(f"{place}.{name}: unknown")
    if isinstance(value, list) and "items" in schema:
        found += [x for i, inner in enumerate(value) for x in violations(inner, schema["items"], f"{place}[{i}]")]
    return found


def in_dependency_order(needs: dict[str, set[str]]) -> tuple[list[str], set[str]]:
    """Names so that each follows those it needs, else in the given order; and those in or behind a circle."""
    order: list[str] = []
    waiting = {name: (needed - {name} if name not in needed else needed) & needs.keys() for name, needed in needs.items()}
    users: dict[str, list[str]] = {}
    for name, needed in waiting.items():
        for other in needed:
            users.setdefault(other, []).append(name)
    ready = [name for name, needed in waiting.items() if not needed]
    while ready:
        order += ready
        freed = []
        for name in ready:
            for user in users.get(name, []):
                waiting[user].discard(name)
                if not waiting[user]:
                    freed.append(user)
        ready = freed
    stuck = [name for name in needs if waiting[name]]
    return order + stuck, set(stuck)


def _linked(calls: list[dict], schemas: dict[str, dict]) -> list[dict]:
    """A message's calls in order, each with its arguments, result and errors."""
    found: dict[str, dict] = {}
    for i, call in enumerate(sorted(calls, key=lambda c: c["position"])):
        results = call["results"] or []
        errors = ["no result"] if not results else ["several results"] if len(results) > 1 else []
        name = call["call_id"]
        if name is None or name in found:
            errors.append("no identifier" if name is None else "repeated identifier")
        try:
            arguments = json.loads(call["arguments"] or "")
            canonical(arguments)
        except (ValueError, RecursionError):
            arguments, wrong = call["arguments"], ["arguments: not JSON"]
        else:
            wrong = violations(arguments, schemas[call["name"]]) if call["name"] in schemas else ["unknown tool"]
        key = name if name is not None and name not in found else f"\0{i}"
        found[key] = {"arguments": arguments, "errors": errors + wrong, "id": name, "name": call["name"], "result": results[0] if results else None}
        if results[1:]:
            found[key]["further_results"] = results[1:]
    order, stuck = in_dependency_order({key: references(call["arguments"]) for key, call in found.items()})
    for key in stuck:
        found[key]["errors"].append("circular reference")
    return [found[key] for key in order]


def answered(events: list[dict]) -> Iterator[tuple[dict, list[str | None]]]:
    """The calls that share an identifier, each with its results.

    ``events`` are the calls, which have a ``position`` in their message, and the
    results.  By turn, a result answers the oldest call that still waits, or adds
    to the latest one.  Results told before any call come last.
    """
    calls: list[tuple[dict, list[str | None]]] = []
    waiting: deque[list[str | None]] = deque()
    early = []
    for event in sorted(events, key=lambda e: (e["turn"] is None, e["turn"], e["position"] is None, e["text"] is None, e["text"], e["message_id"], e["position"])):
        if event["position"] is not None:
            calls.append((event, []))
            waiting.append(calls[-1][1])
        elif calls:
            (waiting.popleft() if waiting else calls[-1][1]).append(event["text"])
        else:
            early.append(event["text"])
    for text in early if calls else ():
        (waiting.popleft() if waiting else calls[-1][1]).append(text)
    yield from calls


def format_chats(messages: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """One row a message: ``conv_id, turn, calls, faulty, message``.

    ``messages`` has ``conv_id``, ``turn``, ``role``, ``text``, ``tool_calls``
    (array of ``call_id, name, arguments``, or null) and ``call_id``, which names
    the call that a message of role ``tool`` answers.  ``schemas`` has the JSON
    schema of each tool's arguments.

    A result moves into the message of its call.  If there are several, the first
    one by turn, then text, is its ``result`` and the others are its
    ``further_results``; calls with the same identifier share them out in order of
    turn.  Results that no call of their conversation asks for stay messages of
    their own.  An argument ``{"$ref": id}`` stands for
    another call's result, and calls follow those they need.  ``message`` is
    canonical JSON, ``faulty`` the number of calls with errors.
    """
    given = stored(
        messages.select("conv_id", "turn", F.col("role").cast("string").alias("role"), F.col("text").cast("string").alias("text"), "tool_calls", "call_id", F.monotonically_increasing_id().alias("message_id")),
        "messages",
    )
    results = given.where("role = 'tool' and conv_id is not null and call_id is not null")
    calls = given.where("role is distinct from 'tool'").select("conv_id", "turn", "text", "message_id", F.posexplode("tool_calls").alias("position", "call"))
    calls = calls.select("conv_id", "turn", "text", "message_id", "position", "call.call_id", "call.name", "call.arguments")
    linkable = F.col("conv_id").isNotNull() & F.col("call_id").isNotNull()
    events = calls.where(linkable).unionByName(results.drop("role", "tool_calls"), allowMissingColumns=True)
    fields = ["turn", "text", "message_id", "position", "name", "arguments"]
    grouped = events.groupBy("conv_id", "call_id").agg(F.collect_list(F.struct(*fields)).alias("events"))
    kept = ["message_id", "position", "call_id", "name", "arguments", "results"]

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int64(), pa.int32(), pa.string(), pa.string(), pa.string(), pa.list_(pa.string())]
        for batch in batches:
            rows = [
                (call["message_id"], call["position"], call_id, call["name"], call["arguments"], told)
                for call_id, own in zip(batch.column("call_id").to_pylist(), batch.column("events").to_pylist())
                for call, told in answered(own)
            ]
            columns = zip(*rows) if rows else [()] * len(kept)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], kept)

    linked = grouped.select("call_id", "events").mapInArrow(link, "message_id bigint, position int, call_id string, name string, arguments string, results array<string>")
    unlinked = calls.where(~linkable).withColumn("results", F.lit(None).cast("array<string>")).select(kept)
    per_message = linked.union(unlinked).groupBy("message_id").agg(F.collect_list(F.struct("position", "call_id", "name", "arguments", "results")).alias("linked"))
    asked = calls.select("conv_id", "call_id").where("call_id is not null").distinct()
    told = given.where("role is distinct from 'tool'").join(per_message, "message_id", "left")
    stray = given.where("role = 'tool'").join(asked, ["conv_id", "call_id"], "left_anti").withColumn("linked", F.lit(None).cast(told.schema["linked"].dataType))
    columns = ["conv_id", "turn", "role", "text", "call_id", "linked"]

    def serialise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, faulty, texts = [], [], []
            for role, text, call_id, linked in zip(*(batch.column(c).to_pylist() for c in columns[2:])):
                calls = _linked(linked or [], schemas)
                message = {"role": role, "content": text} | ({"tool_calls": calls} if calls else {}) | ({"tool_call_id": call_id} if role == "tool" else {})
                counts.append(len(calls))
                faulty.append(sum(bool(c["errors"]) for c in calls))
                texts.append(canonical(message))
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), batch.column("turn"), pa.array(counts, pa.int32()), pa.array(faulty, pa.int32()), pa.array(texts, pa.string())], ["conv_id", "turn", "calls", "faulty", "message"])

    kinds = {f.name: f.dataType.simpleString() for f in given.schema}
    return told.select(columns).union(stray.select(columns)).mapInArrow(serialise, f"conv_id {kinds['conv_id']}, turn {kinds['turn']}, calls int, faulty int, message string")
