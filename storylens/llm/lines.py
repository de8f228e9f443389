"""Removal of lines that a site repeats over many of its pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storylens.llm.storage import stored, unused_name


def _line_hash(line: Column) -> Column:
    return F.xxhash64(F.btrim(line, F.lit(" \t\r")))


def boilerplate_lines(docs: DataFrame, site: str = "source", text: str = "text", ratio: float = 0.06, min_pages: int = 3) -> DataFrame:
    """Per site: the hashes of the lines on more than ``ratio`` of its pages.

    A line counts once a page, without surrounding blanks; blank lines don't
    count.  A line on one or two pages (``min_pages``) stays on any site: two pages
    that share a line may be copies of each other.  A site has at most (mean distinct lines a page) /
    ``ratio`` such lines, so its array stays short however many pages it has.
    A null site is a site of its own.

    The ratio lies between two things that look alike: boilerplate on a tenth of
    a site's pages, give or take what chance makes of it, and the text of a
    document that was copied many times, which must stay.
    """
    pages = docs.select(F.col(site).alias("site"), F.split(F.col(text).cast("string"), "\n").alias("lines"))
    blank = F.xxhash64(F.lit(""))
    on_page = F.array_remove(F.array_distinct(F.transform("lines", _line_hash)), blank)
    counted = pages.select("site", F.explode(on_page).alias("line")).groupBy("site", "line").agg(F.count("*").alias("pages")).where(F.col("pages") >= min_pages)
    totals = pages.groupBy(F.col("site").alias("own_site")).agg(F.count("*").alias("all_pages"))
    frequent = counted.join(totals, F.col("site").eqNullSafe(F.col("own_site"))).where(F.col("pages") > ratio * F.col("all_pages"))
    return frequent.groupBy("site").agg(F.sort_array(F.collect_list("line")).alias("lines"))


def drop_boilerplate(docs: DataFrame, site: str = "source", text: str = "text", ratio: float = 0.06, min_pages: int = 3, dropped: str | None = None) -> DataFrame:
    """``docs`` with its boilerplate lines taken out of ``text``.

    All rows and columns stay; a page of nothing but boilerplate keeps an empty
    text and a null text stays null.  ``dropped`` names a column for the number
    of lines taken out of each row, replacing one of that name.
    """
    frequent = stored(boilerplate_lines(docs, site, text, ratio, min_pages), "boilerplate")
    own, common, kept = (unused_name(docs, name) for name in ("site_", "common_", "kept_"))
    frequent = frequent.select(F.col("site").alias(own), F.col("lines").alias(common))
    lines = F.split(F.col(text).cast("string"), "\n")
    rest = F.filter(lines, lambda line: ~F.array_contains(common, _line_hash(line)))
    joined = docs.join(frequent, F.col(site).eqNullSafe(F.col(own)), "left")
    joined = joined.withColumn(kept, F.when(F.col(common).isNotNull(), rest))
    if dropped:
        joined = joined.withColumn(dropped, F.coalesce(F.size(lines) - F.size(kept), F.lit(0)))
    cleaned = F.when(F.col(kept).isNull(), F.col(text)).otherwise(F.array_join(kept, "\n"))
    return joined.withColumn(text, cleaned).drop(own, common, kept)
