"""Named queries over a folder of input tables.

Each function takes a Spark session and the folder holding the tables
(``web_events.parquet``, ``path_loads.parquet``, ...) and returns a lazy
DataFrame.  Date parameters default from the data itself:

* reports and purchase paths run for the day after the newest export day
  (so "yesterday" is the newest complete day of events);
* jobs keyed on loaded purchase paths (enrichment, story delta, running
  totals) run for the day after the newest loaded purchase day.

Beside each function whose result can be stated in SQL lies ``<name>.sql``:
the same result written independently for DuckDB over views named after
the tables.  The tests compare the two.
"""

from __future__ import annotations

from pathlib import Path

from storylens.catalog.queries import *

_SQL_DIR = Path(__file__).parent


def sql_statements() -> dict[str, str]:
    """DuckDB statements keyed by query name."""
    return {p.stem: p.read_text() for p in sorted(_SQL_DIR.glob("*.sql"))}
