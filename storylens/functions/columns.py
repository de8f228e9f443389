"""Scalar cleaning and time rules shared by the reports and attribution jobs."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from storylens.config import DAY_US, INVALID_DATE, NO_PUBLISH_DATE, NONPRODUCTION_MARKERS

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def contains_ci(col: str | Column, text: str) -> Column:
    """Case-insensitive substring test; NULL for a NULL input."""
    return F.lower(_c(col)).contains(text.lower())


def nonproduction_marker_hits(url: str | Column, markers: Iterable[str] = NONPRODUCTION_MARKERS):
    """``(marker, condition)`` pairs, one per non-production marker."""
    return [(m, contains_ci(url, m)) for m in markers]


def markers_pattern(markers: Iterable[str] = NONPRODUCTION_MARKERS) -> str:
    """A regular expression finding any of the (literal) markers."""
    return "|".join(f"\\Q{m.lower()}\\E" for m in markers)


def is_production_url(url: str | Column, markers: Iterable[str] = NONPRODUCTION_MARKERS) -> Column:
    """True when the URL is present and contains none of the markers, in any case.

    The URL is referenced once: a parameter lookup is inlined wherever it is
    referenced, and one reference keeps the generated code small enough for
    the JVM to compile it.
    """
    return F.coalesce(~F.lower(_c(url)).rlike(markers_pattern(markers)), F.lit(False))


def session_key(user: str | Column, session: str | Column, sep: str = "") -> Column:
    """``user`` + ``sep`` + session number as text; NULL if either is NULL."""
    return F.concat(_c(user), F.lit(sep), _c(session).cast("string"))


def clean_section(col: str | Column) -> Column:
    """Section with every ``channel=`` removed."""
    return F.replace(_c(col), F.lit("channel="), F.lit(""))


def clean_subsection(col: str | Column) -> Column:
    """Subsection with every ``c7=`` removed."""
    return F.replace(_c(col), F.lit("c7="), F.lit(""))


def strip_query_string(url: str | Column) -> Column:
    """Text before the first ``?``; NULL when nothing precedes it."""
    return F.nullif(F.substring_index(_c(url), "?", 1), F.lit(""))


def canonical_url(url: str | Column) -> Column:
    """Every literal ``m.`` becomes ``www.``, then the query string is cut.

    This also rewrites ``m.`` inside paths (``/a-team.html`` becomes
    ``/a-teawww.html``), which is how the stored reports have always keyed
    their URLs; :func:`host_only_url` is the variant that touches only the host.
    """
    return strip_query_string(F.replace(_c(url), F.lit("m."), F.lit("www.")))


def host_only_url(url: str | Column) -> Column:
    """Maps a leading ``https://m.`` (either case of ``m``) to ``https://www.``,
    leaves the rest of the URL alone, then cuts the query string."""
    u = _c(url)
    head = F.substring(u, 1, 10)
    mapped = F.when(
        head.isin("https://m.", "https://M."), F.concat(F.lit("https://www."), F.substring(u, 11, 1 << 30))
    ).otherwise(u)
    return strip_query_string(mapped)


def _hour_labels() -> dict[str, int]:
    # Labels '12 am', '1 am', ..., '11 am', '12 pm', '1 pm', ..., '11 pm'.
    return {f"{(h % 12) or 12} {'am' if h < 12 else 'pm'}": h for h in range(24)}


def publish_hour(label: str | Column) -> Column:
    """Hour 0-23 of an exact ``h am`` / ``h pm`` label, else NULL."""
    pairs = []
    for text, hour in _hour_labels().items():
        pairs += [F.lit(text), F.lit(hour).cast("bigint")]
    return F.try_element_at(F.create_map(*pairs), _c(label))


# Month names accepted in long dates, full and three-letter, lower case.
_MONTHS = [
    "january", "february", "march", "april", "may", "june",
    "july", "august", "september", "october", "november", "december",
]
_LONG_DATE = r"^([A-Za-z]+) ([0-9]{1,2}), ?([0-9]{4})\z"


def _month_map() -> Column:
    names: dict[str, int] = {}
    for i, name in enumerate(_MONTHS, start=1):
        names[name] = i
        names[name[:3]] = i
    pairs = []
    for name, num in names.items():
        pairs += [F.lit(name), F.lit(num)]
    return F.create_map(*pairs)


def parse_long_date(col: str | Column, strict: bool = False) -> Column:
    """Reads ``Month d, yyyy`` as a date.

    The month is a full or three-letter English name in any case, the day
    may have a leading zero, and the space after the comma is optional.  Text
    of another shape, or a day that does not exist, reads as NULL; with
    ``strict=True`` a non-NULL text that does not parse raises.
    """
    c = _c(col)
    month = F.try_element_at(_month_map(), F.lower(F.regexp_extract(c, _LONG_DATE, 1)))
    day = F.regexp_extract(c, _LONG_DATE, 2)
    year = F.regexp_extract(c, _LONG_DATE, 3)
    iso = F.concat_ws("-", year, month.cast("string"), day)
    parsed = F.when(month.isNotNull(), F.try_to_date(iso, "yyyy-M-d"))
    if strict:
        parsed = F.when(
            c.isNotNull() & parsed.isNull(), F.raise_error(F.concat(F.lit("unparseable date: "), c))
        ).otherwise(parsed)
    return parsed


def publish_weekday(col: str | Column) -> Column:
    """English weekday of a long date; the two sentinels pass through."""
    c = _c(col)
    return F.when(c.isin(NO_PUBLISH_DATE, INVALID_DATE), c).otherwise(
        F.date_format(parse_long_date(c), "EEEE")
    )


def is_all_digits(col: str | Column) -> Column:
    """True for a non-empty text of ASCII digits only (no sign, no newline)."""
    return _c(col).rlike(r"\A[0-9]+\z")


def epoch_to_timestamp(value: str | Column, unit: str = "micros") -> Column:
    """Epoch microseconds (or ``unit="millis"``) as a UTC wall-clock ``TIMESTAMP_NTZ``.

    Unlike ``timestamp_micros``, the result does not depend on the session
    time zone.
    """
    if unit == "millis":
        return F.timestamp_add("MILLISECOND", _c(value), F.expr(_EPOCH_NTZ))
    if unit != "micros":
        raise ValueError(f"unknown epoch unit {unit!r}")
    return F.timestamp_add("MICROSECOND", _c(value), F.expr(_EPOCH_NTZ))


def local_datetime(micros: str | Column, tz: str) -> Column:
    """Local wall-clock time (``TIMESTAMP_NTZ``) in ``tz`` of epoch microseconds."""
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), epoch_to_timestamp(micros))


def local_day(micros: str | Column, tz: str) -> Column:
    """Calendar date in ``tz`` of epoch microseconds, daylight saving applied."""
    return local_datetime(micros, tz).cast("date")


def days_before(view_us: str | Column, purchase_us: str | Column) -> Column:
    """Whole 24-hour periods from purchase back to view, truncated toward zero.

    Zero or negative for views before the purchase.
    """
    # SQL ``div`` is exact integer division truncating toward zero.
    return F.call_function("div", _c(view_us) - _c(purchase_us), F.lit(DAY_US))


def has_plain_date(col: str | Column) -> Column:
    """True when the publish date is present and has no ``:`` (no time of day)."""
    return F.coalesce(~_c(col).contains(":"), F.lit(False))


def iso_text_to_date(col: str | Column) -> Column:
    """The date written exactly as ``yyyy-MM-dd`` text, else NULL."""
    c = _c(col)
    d = F.try_to_date(c, "yyyy-MM-dd")
    return F.when(F.date_format(d, "yyyy-MM-dd") == c, d)
