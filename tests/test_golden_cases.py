"""Small hand-built cases with results worked out from the rules.

Every row here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from storylens.operators import attribution, stories
from tests.events_builder import event, frame, micros

D = dt.date(2024, 1, 31)

BASE = {
    "ga_session_id": 1,
    "article_id": 1,
    "full_url": "https://www.example.com/a",
    "page_name": "A",
    "page_level": "story",
    "page_section": "channel=news",
    "subsection": "c7=local",
    "publish_date": "january 5, 2024",
    "time_published": "1 pm",
    "author": "x",
    "content_source": "staff",
    "all_sections": "news",
}


def view(day=dt.date(2024, 1, 30), user="u1", name="page_view", **changes):
    values = dict(BASE)
    values.update(changes)
    return event(day, name, user, micros(dt.datetime.combine(day, dt.time(12))), values)


def report_rows(spark):
    rows = [
        view(),
        view(full_url="https://m.example.com/a?x=1"),
        view(user="u2", page_name="A2"),
        view(user="u2", ga_session_id=2, subsection="comments"),
        view(user="u3", ga_session_id=None, page_level="section"),
        view(user="u4", publish_date="2024-01-05 10:00"),
        view(full_url="https://STAGE.example.com/a"),
        view(full_url=None),
        view(user="u5", day=dt.date(2024, 1, 24), page_name="A3"),
        view(user="u6", day=dt.date(2024, 1, 23)),
        view(day=dt.date(2024, 1, 31)),
        view(article_id=None, page_name="Orphan"),
        view(article_id=2, page_name="B", publish_date="no publish date", time_published="noon",
             subsection="c7=comments", full_url="https://www.example.com/team.html"),
        view(ga_session_id=3, day=dt.date(2023, 11, 2)),
        view(user="u8", publish_date=None),
        view(name="scroll"),
        view(ga_session_id=2),
    ]
    return frame(spark, rows)


def _counts(report):
    return [(r["article_id"], r["pageviews"], r["sessions"], r["users"]) for r in report.collect()]


def test_story_reports_by_window(spark):
    ev = report_rows(spark)
    assert _counts(stories.story_report_7d(ev, D)) == [(1, 9, 7, 6), (2, 1, 1, 1), (None, None, None, None)]
    assert _counts(stories.story_report_30d(ev, D)) == [(1, 8, 6, 5), (2, 1, 1, 1), (None, None, None, None)]
    assert _counts(stories.story_report_90d(ev, D)) == [(1, 9, 7, 5), (2, 1, 1, 1), (None, None, None, None)]


def test_story_report_metadata(spark):
    rows = stories.story_report_7d(report_rows(spark), D).collect()
    a, b, orphan = rows
    assert (a["page_name"], a["full_url"], a["publish_dow"], a["time_published_24hr"]) == (
        "A", "https://www.example.com/a", "Friday", 13)
    assert (a["page_section"], a["subsection"]) == ("news", "local")
    assert (b["page_name"], b["full_url"], b["publish_dow"], b["time_published_24hr"], b["subsection"]) == (
        "B", "https://www.example.com/teawww.html", "no publish date", None, "comments")
    assert orphan["page_name"] == "Orphan"
    assert all(orphan[c] is None for c in orphan.asDict() if c != "page_name")


def test_tied_variants_take_smallest_values(spark):
    rows = [view(page_name="B"), view(user="u2", page_name="A")]
    top = stories.story_report_30d(frame(spark, rows), D).collect()
    assert top[0]["page_name"] == "A"


def _path_event(day, name, user, local, **values):
    return event(day, name, user, micros(local), values)


def path_rows(spark):
    d30, d29 = dt.date(2024, 1, 30), dt.date(2024, 1, 29)
    t = dt.datetime
    v = dict(page_section="channel=news", page_level="story")
    rows = [
        _path_event(d30, "purchase_complete", "u1", t(2024, 1, 30, 12)),
        _path_event(d30, "page_view", "u1", t(2024, 1, 30, 11), article_id=1, **v),
        _path_event(d29, "page_view", "u1", t(2024, 1, 29, 13), article_id=1, **v),
        _path_event(d29, "page_view", "u1", t(2024, 1, 29, 12), article_id=2, **v),
        _path_event(dt.date(2024, 1, 1), "page_view", "u1", t(2024, 1, 1, 0), article_id=3, **v),
        _path_event(d30, "page_view", "u1", t(2024, 1, 30, 8), article_id=-5, **v),
        _path_event(dt.date(2023, 12, 31), "page_view", "u1", t(2023, 12, 31, 18), article_id=3, **v),
        _path_event(d30, "page_view", "u1", t(2024, 1, 30, 12), article_id=1, **v),
        _path_event(dt.date(2024, 1, 28), "page_view", "u1", t(2024, 1, 28, 12), article_id=1, dti_id=7, **v),
        _path_event(dt.date(2024, 1, 28), "page_view", "u1", t(2024, 1, 28, 13), **v),
        _path_event(d30, "purchase_complete", "u2", t(2024, 1, 30, 10)),
        _path_event(d30, "purchase_complete", "u2", t(2024, 1, 30, 20)),
        _path_event(d29, "page_view", "u2", t(2024, 1, 29, 15), article_id=1, **v),
        _path_event(d30, "purchase_complete", "u3", t(2024, 1, 30, 9)),
        _path_event(d29, "purchase_complete", "u4", t(2024, 1, 29, 9)),
        _path_event(dt.date(2024, 1, 28), "page_view", "u4", t(2024, 1, 28, 12), article_id=1, **v),
    ]
    return frame(spark, rows)


EXPECTED_PATHS = sorted(
    [
        ("u1", "1", 0), ("u1", "1", 0), ("u1", "2", -1), ("u1", "3", -29), ("u1", "-5", 0),
        ("u2", "1", 0), ("u2", "1", -1),
    ]
)


def test_purchase_paths_boundaries(spark):
    got = attribution.purchase_paths(path_rows(spark), D).collect()
    assert sorted((r["user_id"], r["article_id"], r["days_before_purchase"]) for r in got) == EXPECTED_PATHS
    assert {r["purchase_date"] for r in got} == {"2024-01-30"}
    assert {r["section"] for r in got} == {"channel=news"}


def _paths_df(spark):
    rows = [("2024-01-30", d, a, "channel=news", "story", u) for u, a, d in EXPECTED_PATHS]
    return spark.createDataFrame(rows, "purchase_date string, days_before_purchase long, article_id string, "
                                       "section string, page_level string, user_id string")


def _stories(spark, rows):
    schema = ("article_id long, page_name string, author string, subsection string, publish_date string, "
              "page_section string, sessions long")
    return spark.createDataFrame(rows, schema)


def test_enrichment(spark):
    s = _stories(spark, [
        (1, "A", "x", "local", "january 5, 2024", "news", 1),
        (2, "B", "x", "local", "invalid date", "news", 1),
        (3, "C", "x", "local", "no publish date", "news", 1),
    ])
    got = attribution.enrich_paths(_paths_df(spark), s).collect()
    assert sorted((r["article_id"], r["user_id"], r["days_before_purchase"], r["page_name"], r["pub_date"]) for r in got) == [
        ("1", "u1", 0, "A", dt.date(2024, 1, 5)),
        ("1", "u2", -1, "A", dt.date(2024, 1, 5)),
        ("1", "u2", 0, "A", dt.date(2024, 1, 5)),
        ("3", "u1", -29, "C", None),
    ]
    assert all(r["purchase_date"] == dt.date(2024, 1, 30) for r in got)


def _key(r):
    return (r["article_id"] is None, r["article_id"] or "", r["page_name"] or "")


def test_delta_and_merge(spark):
    s = _stories(spark, [
        (1, "A", None, None, None, None, 10),
        (4, "D", None, None, None, None, 5),
        (5, "E", None, None, None, None, 2),
        (None, "Orphan", None, None, None, None, None),
    ])
    delta = attribution.story_delta(s, _paths_df(spark))
    got = sorted(((r["article_id"], r["page_name"], r["sessions"], r["paths"]) for r in delta.collect()), key=lambda t: (t[0] is None, t[0] or ""))
    assert got == [("1", "A", 10, 2), ("2", None, 0, 1), ("3", None, 0, 1), ("4", "D", 5, 0), ("5", "E", 2, 0), (None, "Orphan", 0, 0)]
    prev = spark.createDataFrame(
        [("1", "Old", None, None, None, None, 100, None), ("3", "C", None, None, None, None, 7, 4),
         ("4", None, None, None, None, None, 0, 1), ("9", "Z", None, None, None, None, None, 3),
         (None, "Orphan", None, None, None, None, 0, 0)],
        "article_id string, page_name string, author string, pub_date date, page_section string, "
        "subsection string, sessions long, paths long",
    )
    merged = attribution.merge_running_totals(prev, delta, dt.date(2024, 1, 30)).collect()
    got = sorted(((r["article_id"], r["page_name"], r["sessions"], r["paths"]) for r in merged), key=lambda t: (t[0] is None, t[0] or ""))
    assert got == [
        ("1", "Old", 110, 2), ("2", None, 0, 1), ("3", "C", 7, 5), ("4", None, 5, 1), ("5", "E", 2, 0),
        ("9", "Z", None, 3), (None, "Orphan", 0, 0), (None, "Orphan", 0, 0),
    ]
    assert {r["as_of_date"] for r in merged} == {dt.date(2024, 1, 30)}


def test_merge_rejects_repeated_delta_ids(spark):
    import pytest

    delta = spark.createDataFrame(
        [("1", "A", None, None, None, None, 1, 1), ("1", "B", None, None, None, None, 1, 1)],
        "article_id string, page_name string, author string, pub_date date, page_section string, "
        "subsection string, sessions long, paths long",
    )
    prev = delta.limit(0)
    with pytest.raises(Exception, match="repeats article_id"):
        attribution.merge_running_totals(prev, delta, dt.date(2024, 1, 30)).collect()


def test_reports_from_one_plan_equal_the_single_ones(spark, sf001, odd):
    from storylens import catalog
    from tests.compare import normalized

    for folder in (sf001, odd):
        together = catalog.story_reports_daily(spark, folder).collect()
        for name in ("story_report_7d", "story_report_30d", "story_report_90d", "story_report_yesterday", "story_report_ytd"):
            single = getattr(catalog, name)(spark, folder)
            assert together[0].__fields__ == ["report", *single.columns]
            assert normalized(r[1:] for r in together if r["report"] == name) == normalized(single.collect()), name


def test_other_markers_change_traffic_and_metadata_of_all_reports(spark):
    day = dt.date(2024, 2, 14)
    page = {"article_id": 1, "page_level": "story", "subsection": "c7=local", "publish_date": "February 1, 2024", "ga_session_id": 1}
    urls = ["https://stage.example.com/a", "https://www.example.com/b", "https://beta.example.com/c"]
    ev = frame(spark, [event(day, "page_view", "u", 1, page | {"full_url": url}) for url in urls for _ in range(len(url) % 3 + 1)])
    windows = stories.report_windows(day + dt.timedelta(days=1))
    for markers in (("https://stage",), ("www.", "beta")):
        kept = [url for url in urls if not any(m in url for m in markers)]
        views = {url: len(url) % 3 + 1 for url in kept}
        top = min(views, key=lambda url: (-views[url], url))
        got = stories.story_reports(ev, windows, markers).collect()
        assert sorted(r["report"] for r in got) == sorted(windows)
        assert {(r["full_url"], r["pageviews"]) for r in got} == {(top, sum(views.values()))}
