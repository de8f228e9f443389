"""Audits on rows made up for the test."""

from __future__ import annotations

import datetime as dt

from storylens.operators import audits
from tests.events_builder import event, frame

DAY = dt.date(2026, 1, 5)


def _rows():
    base = event(DAY, "page_view", "u", 1, {"a": "x", "b": "y"})

    def changed(place, value):
        return (*base[:place], value, *base[place + 1 :])

    others = [
        changed(4, None),
        changed(4, "null"),
        changed(4, ""),
        changed(5, base[5][::-1]),
        changed(5, None),
        changed(5, []),
        changed(5, [None]),
        changed(5, [("a", None)]),
        changed(5, [("a", (None, None))]),
        changed(5, [("a", ("1", None))]),
        changed(5, [("a", (None, 1))]),
        changed(7, None),
        changed(7, (None, None, None)),
        changed(7, ("desktop", None, "Linux")),
        changed(7, ("desktop", "Linux", None)),
        changed(0, DAY + dt.timedelta(days=1)),
    ]
    return [base, *others, base, *others[:3], base]


def test_only_equal_rows_are_repeated(spark):
    found = {tuple(r) for r in audits.duplicate_event_audit(frame(spark, _rows())).collect()}
    assert found == {(DAY, 21, 16, 5), (DAY + dt.timedelta(days=1), 1, 1, 0)}


def test_repeated_rows_are_found_without_gathering_parameters(spark, capsys):
    audits.duplicate_event_audit(frame(spark, _rows())).explain()
    steps = [line for line in capsys.readouterr().out.splitlines() if "Aggregate" in line or "Exchange" in line]
    assert steps and not [line for line in steps if "event_params" in line]
