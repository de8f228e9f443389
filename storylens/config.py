"""Settings shared by the jobs.

Every literal that shapes a result (time zone, event names, the markers
of non-production URLs, look-back lengths) is an argument with the default
below, so that no transform reads the clock or hides a constant.
"""

from __future__ import annotations

from dataclasses import dataclass

# Microseconds in one 24-hour day; event timestamps are epoch microseconds.
DAY_US = 86_400_000_000

# Local time zone of the reporting day.
REPORT_TZ = "America/Chicago"

PAGE_VIEW = "page_view"
PURCHASE = "purchase_complete"

# Substrings (matched case-insensitively anywhere in the URL) that mark
# staging, preview and local pages, which reports leave out.
NONPRODUCTION_MARKERS = (
    "https://stage",
    "https://prod-",
    "https://rebrand-",
    "localhost",
    "vercel",
)

# Publish-date texts that are sentinels rather than dates.
NO_PUBLISH_DATE = "no publish date"
INVALID_DATE = "invalid date"

# How far back a purchase looks for article views, in days.
LOOKBACK_DAYS = 30


@dataclass(frozen=True)
class Settings:
    """What a deployment of the jobs can set."""

    lookback_days: int = LOOKBACK_DAYS
    markers: tuple[str, ...] = NONPRODUCTION_MARKERS
