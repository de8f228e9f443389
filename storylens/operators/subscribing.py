"""What leads readers to subscribe, and what a paywall would do."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storylens.config import DAY_US, PAGE_VIEW, PURCHASE
from storylens.functions import clean_section, is_production_url, param_int, param_string
from storylens.operators.traffic import production_views


def time_to_purchase_curve(events: DataFrame) -> DataFrame:
    """The share of readers that has not subscribed, by days since their first story.

    Readers are followed from their first story view as a non-subscriber until they
    buy, or until the newest event.  Those still followed count as at risk up to
    then, so recent arrivals don't make the share look larger (Kaplan-Meier
    estimate).  Browsers that had bought before are left out.
    """
    story = (F.col("event_name") == PAGE_VIEW) & (param_string("page_level") == "story") & param_int("dti_id").isNull()
    times = events.where(F.col("user_pseudo_id").isNotNull() & F.col("event_name").isin(PAGE_VIEW, PURCHASE)).select(
        "user_pseudo_id",
        F.when(story & is_production_url(param_string("full_url")), F.col("event_timestamp")).alias("read"),
        F.when(F.col("event_name") == PURCHASE, F.col("event_timestamp")).alias("bought"),
    )
    readers = times.groupBy("user_pseudo_id").agg(F.min("read").alias("read"), F.min("bought").alias("bought"))
    newest = events.agg(F.max("event_timestamp")).first()[0]
    left = F.coalesce("bought", F.lit(newest).cast("bigint"))
    days = readers.where("read is not null and (bought is null or bought > read)").select(
        F.call_function("div", left - F.col("read"), F.lit(DAY_US)).alias("day"), F.col("bought").isNotNull().alias("buyer")
    )
    daily = days.groupBy("day").agg(F.count_if("buyer").alias("buyers"), F.count_if(~F.col("buyer")).alias("censored"))
    later = F.sum(F.col("buyers") + F.col("censored")).over(Window.orderBy(F.desc("day")))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    at_risk = daily.select("day", later.alias("at_risk"), "buyers", "censored")
    return at_risk.withColumn("not_subscribed", F.product(1 - F.col("buyers") / F.col("at_risk")).over(so_far))


def paywall_simulation(events: DataFrame, limits: Iterable[int] = range(1, 21)) -> DataFrame:
    """Readers and views that a monthly number of free stories would stop, for each number.

    A browser's stories of a month are numbered in the order of their first views;
    a limit stops all views of the later ones.  Views are reduced to one row per
    month, browser and story, then to one per month and number.
    """
    views = production_views(events).where(F.col("user_pseudo_id").isNotNull()).select(
        F.trunc("event_day", "month").alias("month"),
        "user_pseudo_id",
        "event_timestamp",
        param_int("article_id").alias("article_id"),
        param_string("page_level").alias("page_level"),
        param_int("dti_id").alias("dti_id"),
    ).where("page_level = 'story' and article_id >= 0 and dti_id is null")
    read = views.groupBy("month", "user_pseudo_id", "article_id").agg(F.min("event_timestamp").alias("first"), F.count("*").alias("views"))
    order = Window.partitionBy("month", "user_pseudo_id").orderBy("first", "article_id")
    numbers = read.withColumn("number", F.row_number().over(order)).groupBy("month", "number").agg(F.sum("views").alias("views"), F.count("*").alias("readers"))
    each = numbers.withColumn("free_stories", F.explode(F.array(*map(F.lit, limits)).cast("array<int>")))

    def total(what: str, where: Column | bool) -> Column:
        return F.sum(F.when(where, F.col(what)).otherwise(0))

    number, free = F.col("number"), F.col("free_stories")
    return each.groupBy("month", "free_stories").agg(
        total("readers", number == 1).alias("readers"),
        total("readers", number == free + 1).alias("readers_stopped"),
        F.sum("views").alias("views"),
        total("views", number > free).alias("views_stopped"),
    )


TAGS = ("utm_source", "utm_medium", "utm_campaign")


def campaign_tags(url: Column) -> list[Column]:
    """The campaign tags of a URL as sent; missing and empty ones are NULL."""
    query = F.regexp_extract(url, r"\A[^?#]*\?([^#]*)", 1)
    return [F.nullif(F.regexp_extract(query, rf"(?:\A|&){tag}(?:=([^&]*))?(?=&|\z)", 1), F.lit("")).alias(tag) for tag in TAGS]


def campaign_attribution(events: DataFrame, days: int = 30) -> DataFrame:
    """Views, readers and purchases of each campaign link.

    A purchase is credited to the last link its browser came through in the ``days``
    times 24 hours before; the rest forms a row without tags.  Of the days before
    a purchase's own (in UTC), only the last link of each can matter, so a purchase
    meets one row a day, and a busy browser is split by day.
    """
    touches = production_views(events).where(F.col("user_pseudo_id").isNotNull()).select(
        "user_pseudo_id", F.col("event_timestamp").alias("t"), *campaign_tags(param_string("full_url"))
    ).where("utm_source is not null")
    bought = events.where(F.col("event_name") == PURCHASE).groupBy(F.col("user_pseudo_id").alias("buyer"), F.col("event_timestamp").alias("at")).agg(F.count("*").alias("n"))
    day = F.call_function("div", F.col("t"), F.lit(DAY_US))
    # the latest comes first, of equally late ones that with the smallest tags, NULLs last
    place = F.struct((-F.col("t")).alias("t"), *[x for tag in TAGS for x in (F.col(tag).isNull().alias(f"no_{tag}"), F.col(tag).alias(tag))]).alias("place")
    dated = touches.select("user_pseudo_id", day.alias("day"), "t", place)
    last = dated.groupBy("user_pseudo_id", "day").agg(F.min("place").alias("place"))
    bought_day = F.call_function("div", F.col("at"), F.lit(DAY_US))
    same_day = bought.join(dated, (F.col("buyer") == F.col("user_pseudo_id")) & (bought_day == F.col("day")) & (F.col("t") < F.col("at"))).select("buyer", "at", "place")
    reach = bought.select("buyer", "at", F.explode(F.sequence(bought_day - days, bought_day - 1)).alias("earlier"))
    before = reach.join(last, (F.col("buyer") == F.col("user_pseudo_id")) & (F.col("earlier") == F.col("day")) & (-F.col("place.t") >= F.col("at") - days * DAY_US)).select("buyer", "at", "place")
    credited = same_day.union(before).groupBy("buyer", "at").agg(F.min("place").alias("place")).withColumnsRenamed({"buyer": "b", "at": "a"})
    purchases = bought.join(credited, (F.col("buyer") == F.col("b")) & (F.col("at") == F.col("a")), "left")
    sales = purchases.groupBy(*[F.col(f"place.{tag}").alias(tag) for tag in TAGS]).agg(F.sum("n").alias("purchases"))
    reads = touches.groupBy(*TAGS).agg(F.count("*").alias("views"), F.countDistinct("user_pseudo_id").alias("readers"))
    none = F.lit(0).cast("bigint")
    both = reads.select(*TAGS, "views", "readers", none.alias("purchases")).union(sales.select(*TAGS, none, none, "purchases"))
    return both.groupBy(*TAGS).agg(*[F.sum(c).alias(c) for c in ("views", "readers", "purchases")])


def discovery_paths(events: DataFrame, days: int = 30) -> DataFrame:
    """Each buyer's sections in the order of first reading them before their first purchase.

    ``user_pseudo_id`` and ``sections``; buyers without a view in the ``days`` times 24
    hours before are left out.
    """
    known = events.where(F.col("user_pseudo_id").isNotNull())
    bought = known.where(F.col("event_name") == PURCHASE).groupBy(F.col("user_pseudo_id").alias("buyer")).agg(F.min("event_timestamp").alias("at"))
    views = known.where(F.col("event_name") == PAGE_VIEW).select(
        "user_pseudo_id", "event_timestamp", clean_section(param_string("page_section")).alias("section"),
        param_int("dti_id").alias("dti_id"), param_int("article_id").alias("article_id"),
    ).where("section is not null and dti_id is null and article_id is not null")
    within = (F.col("event_timestamp") < F.col("at")) & (F.col("event_timestamp") >= F.col("at") - days * DAY_US)
    first = views.join(bought, (F.col("user_pseudo_id") == F.col("buyer")) & within).groupBy("user_pseudo_id", "section").agg(F.min("event_timestamp").alias("t"))
    ordered = F.array_sort(F.collect_list(F.struct("t", "section")))  # a row a section
    return first.groupBy("user_pseudo_id").agg(ordered.getField("section").alias("sections"))


def reading_patterns(events: DataFrame, min_support: float = 0.05, days: int = 30) -> DataFrame:
    """Orders in which buyers discover sections before they subscribe, and how many share each."""
    paths = discovery_paths(events, days).select(F.transform("sections", lambda s: F.array(s)).alias("sequence")).persist()
    buyers = paths.count()
    longest = paths.agg(F.max(F.size("sequence"))).first()[0] or 1
    found = PrefixSpan(minSupport=min_support, maxPatternLength=longest, sequenceCol="sequence").findFrequentSequentialPatterns(paths)
    return found.where("freq >= 2").select(F.flatten("sequence").alias("sections"), F.col("freq").alias("buyers"), (F.col("freq") / F.lit(max(buyers, 1))).alias("support"))
