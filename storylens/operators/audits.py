"""Data-quality audits of the event export and of the stored loads.

Each audit is one aggregation over whole tables: partial aggregation runs
before every shuffle, and grouping keys are days, keys or classes, so no
hot story or device concentrates work in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storylens.config import INVALID_DATE, NO_PUBLISH_DATE, NONPRODUCTION_MARKERS, PAGE_VIEW, PURCHASE, REPORT_TZ
from storylens.functions import (
    is_all_digits,
    iso_text_to_date,
    local_day,
    param_entry,
    param_int,
    param_string,
    parse_long_date,
)
from storylens.operators.readiness import candidate_days


def param_key_audit(events: DataFrame) -> DataFrame:
    """Per parameter key: events carrying it, entries, values per slot, and
    events carrying it more than once."""
    per_event_key = events.select(
        "event_params", F.explode(F.array_distinct(F.col("event_params").getField("key"))).alias("key")
    )
    def same(p):
        return p.getField("key").eqNullSafe(F.col("key"))

    stats = per_event_key.select(
        "key",
        F.size(F.filter("event_params", same)).alias("n"),
        F.size(F.filter("event_params", lambda p: same(p) & p["value"]["string_value"].isNotNull())).alias("ns"),
        F.size(F.filter("event_params", lambda p: same(p) & p["value"]["int_value"].isNotNull())).alias("ni"),
    )
    return stats.groupBy("key").agg(
        F.count(F.lit(1)).alias("events"),
        F.sum("n").cast("bigint").alias("entries"),
        F.sum("ns").cast("bigint").alias("string_values"),
        F.sum("ni").cast("bigint").alias("int_values"),
        F.count_if(F.col("n") > 1).alias("repeated_events"),
    )


def publish_date_class(col) -> F.Column:
    c = F.col(col) if isinstance(col, str) else col
    return (
        F.when(c.isNull(), F.lit("missing"))
        .when(c == NO_PUBLISH_DATE, F.lit(NO_PUBLISH_DATE))
        .when(c == INVALID_DATE, F.lit(INVALID_DATE))
        .when(c.contains(":"), F.lit("timestamp"))
        .when(parse_long_date(c).isNotNull(), F.lit("long date"))
        .otherwise(F.lit("other"))
    )


def publish_date_audit(events: DataFrame) -> DataFrame:
    """Page views and stories per class of publish-date text."""
    views = events.where(F.col("event_name") == PAGE_VIEW).select(
        publish_date_class(param_string("publish_date")).alias("date_class"),
        param_int("article_id").alias("article_id"),
    )
    return views.groupBy("date_class").agg(
        F.count(F.lit(1)).alias("views"), F.countDistinct("article_id").alias("stories")
    )


def nonproduction_traffic(events: DataFrame, markers=NONPRODUCTION_MARKERS) -> DataFrame:
    """Per day and marker: page views left out of reports, and their readers."""
    url = param_string("full_url")
    hits = F.filter(F.array(*[F.lit(m) for m in markers]), lambda m: F.lower(url).contains(m))
    marker = F.when(url.isNull(), F.array(F.lit("missing"))).otherwise(hits)
    rows = events.where(F.col("event_name") == PAGE_VIEW).select(
        "event_day", "user_pseudo_id", F.explode(marker).alias("marker")
    )
    return rows.groupBy("event_day", "marker").agg(
        F.count(F.lit(1)).alias("views"), F.countDistinct("user_pseudo_id").alias("users")
    )


def row_digest(rows: DataFrame) -> F.Column:
    """SHA-256 of a whole row of texts, whole numbers and dates: nested values,
    their order and nulls count."""
    text = F.to_json(F.struct(*rows.columns), {"ignoreNullFields": "false"})
    return F.unhex(F.sha2(text, 256))


def duplicate_event_audit(events: DataFrame) -> DataFrame:
    """Per export day: rows, distinct rows (every column, nested values
    included) and the rows repeating an earlier one.

    Rows are told apart by their digests, so that a task holds 32 bytes of each
    distinct row instead of all its parameters.
    """
    copies = events.groupBy("event_day", row_digest(events).alias("digest")).agg(F.count(F.lit(1)).alias("n"))
    return copies.groupBy("event_day").agg(
        F.sum("n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    ).withColumn("repeated_rows", F.col("rows") - F.col("distinct_rows"))


def late_arrival_audit(events: DataFrame, tz: str = REPORT_TZ) -> DataFrame:
    """Per export day: rows whose local event day is earlier or later, and
    the largest lateness in days."""
    rows = events.select("event_day", local_day("event_timestamp", tz).alias("local_day"))
    late_by = F.datediff("event_day", "local_day")
    return rows.groupBy("event_day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("local_day") < F.col("event_day")).alias("late_rows"),
        F.count_if(F.col("local_day") > F.col("event_day")).alias("early_rows"),
        F.coalesce(F.max(F.when(late_by > 0, late_by)), F.lit(0)).cast("int").alias("max_days_late"),
    )


def path_load_audit(spark, paths: DataFrame) -> DataFrame:
    """Per calendar day between the first and last loaded purchase day: rows,
    distinct rows, buyers, unusable article ids, and whether it was loaded."""
    day = iso_text_to_date("purchase_date")
    lo, hi = paths.agg(F.min(day), F.max(day)).first()
    if lo is None:
        return spark.createDataFrame(
            [], "purchase_date date, rows bigint, distinct_rows bigint, buyers bigint, bad_article_rows bigint, loaded boolean"
        )
    copies = paths.groupBy(*paths.columns).agg(F.count(F.lit(1)).alias("n"))
    per_day = copies.groupBy(day.alias("day")).agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.countDistinct("user_id").alias("buyers"),
        F.sum(F.when(~F.coalesce(is_all_digits("article_id"), F.lit(False)), F.col("n")).otherwise(0))
        .cast("bigint")
        .alias("bad_article_rows"),
    )
    days = candidate_days(spark, lo, hi)
    j = days.join(per_day, "day", "left")
    zero = F.lit(0).cast("bigint")
    return j.select(
        F.col("day").alias("purchase_date"),
        F.coalesce("rows", zero).alias("rows"),
        F.coalesce("distinct_rows", zero).alias("distinct_rows"),
        F.coalesce("buyers", zero).alias("buyers"),
        F.coalesce("bad_article_rows", zero).alias("bad_article_rows"),
        (F.coalesce("rows", zero) > 0).alias("loaded"),
    )


def orphan_story_views(events: DataFrame) -> DataFrame:
    """Per day: story page views without a usable article id, by defect."""
    entry = param_entry("article_id")
    a = entry.getField("value").getField("int_value")
    text = entry.getField("value").getField("string_value")
    n_ids = F.size(F.filter("event_params", lambda p: p.getField("key") == "article_id"))
    rows = events.where(
        (F.col("event_name") == PAGE_VIEW) & (param_string("page_level") == "story")
    ).select("event_day", a.alias("a"), text.alias("t"), n_ids.alias("n"))
    return rows.groupBy("event_day").agg(
        F.count_if(F.col("a").isNull()).alias("missing_id"),
        F.count_if(F.col("a") < 0).alias("negative_id"),
        F.count_if(F.col("a").isNull() & F.col("t").isNotNull()).alias("text_id"),
        F.count_if(F.col("n") > 1).alias("repeated_id"),
    )


def repeat_purchase_audit(events: DataFrame) -> DataFrame:
    """Per purchase day: purchases, buyers, repeat buyers and anonymous purchases."""
    per_buyer = (
        events.where(F.col("event_name") == PURCHASE)
        .groupBy("event_day", "user_pseudo_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    known = F.col("user_pseudo_id").isNotNull()
    return per_buyer.groupBy("event_day").agg(
        F.sum("n").cast("bigint").alias("purchases"),
        F.count_if(known).alias("buyers"),
        F.count_if(known & (F.col("n") >= 2)).alias("repeat_buyers"),
        F.coalesce(F.sum(F.when(~known, F.col("n"))), F.lit(0)).cast("bigint").alias("anonymous"),
    )


def subscriber_view_share(events: DataFrame) -> DataFrame:
    """Per day: page views and readers with and without a subscriber id."""
    rows = events.where(F.col("event_name") == PAGE_VIEW).select(
        "event_day", "user_pseudo_id", param_int("dti_id").isNotNull().alias("sub")
    )
    return rows.groupBy("event_day").agg(
        F.count_if("sub").alias("subscriber_views"),
        F.count_if(~F.col("sub")).alias("other_views"),
        F.countDistinct(F.when(F.col("sub"), F.col("user_pseudo_id"))).alias("subscriber_users"),
        F.countDistinct(F.when(~F.col("sub"), F.col("user_pseudo_id"))).alias("other_users"),
    )
