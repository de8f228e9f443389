"""Queries over the tables with nulls, repeated rows and repeated keys: one row a key."""

from __future__ import annotations

import pytest

from storylens import catalog


def test_replayed_totals_are_one_snapshot_on_odd_rows(spark, odd):
    rows = catalog.totals_replay(spark, odd).collect()
    assert rows and len({r["as_of_date"] for r in rows}) == 1


def test_enriched_paths_are_distinct_on_odd_rows(spark, odd):
    rows = catalog.enrichment_backfill(spark, odd).collect()
    assert len(set(rows)) == len(rows)
