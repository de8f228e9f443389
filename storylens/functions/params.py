"""Lookups in the per-event property bag ``event_params``.

The bag is an array of ``struct<key, value: struct<string_value, int_value>>``
read schema-on-read: a query names a key and a typed slot.  The value of a
key is its *first* entry; a missing key, a NULL or empty bag, or a value
sent in the other slot all read as NULL.

The lookup is ``array_position`` over the array of keys followed by an
index, which Spark compiles into generated code (no lambda per key), so
extracting a dozen keys stays a single cheap projection.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _bag(params: str | Column) -> Column:
    return F.col(params) if isinstance(params, str) else params


def param_entry(key: str, params: str | Column = "event_params", strict: bool = False) -> Column:
    """The first entry of ``key`` in the bag, or NULL.

    With ``strict=True`` a key that occurs more than once in one event
    raises instead of silently taking the first entry.
    """
    bag = _bag(params)
    pos = F.array_position(bag.getField("key"), F.lit(key))
    entry = F.get(bag, (pos - F.lit(1)).cast("int"))
    if strict:
        repeats = F.size(F.filter(bag, lambda p: p.getField("key") == F.lit(key)))
        entry = F.when(
            repeats > 1, F.raise_error(F.lit(f"parameter {key} occurs more than once in an event"))
        ).otherwise(entry)
    return entry


def param_string(key: str, params: str | Column = "event_params", strict: bool = False) -> Column:
    """String slot of the first entry of ``key``."""
    return param_entry(key, params, strict).getField("value").getField("string_value")


def param_int(key: str, params: str | Column = "event_params", strict: bool = False) -> Column:
    """Integer slot of the first entry of ``key``."""
    return param_entry(key, params, strict).getField("value").getField("int_value")
