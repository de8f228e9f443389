"""Declared schemas of the input tables and of the tables the jobs write."""

from __future__ import annotations

from pyspark.sql import types as T

PARAM_VALUE = T.StructType(
    [
        T.StructField("string_value", T.StringType()),
        T.StructField("int_value", T.LongType()),
    ]
)

EVENT_PARAMS = T.ArrayType(
    T.StructType([T.StructField("key", T.StringType()), T.StructField("value", PARAM_VALUE)])
)

WEB_EVENTS = T.StructType(
    [
        T.StructField("event_day", T.DateType()),
        T.StructField("event_date", T.StringType()),
        T.StructField("event_timestamp", T.LongType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("user_pseudo_id", T.StringType()),
        T.StructField("event_params", EVENT_PARAMS),
        T.StructField("event_bundle_sequence_id", T.LongType()),
        T.StructField(
            "device",
            T.StructType(
                [
                    T.StructField("category", T.StringType()),
                    T.StructField("operating_system", T.StringType()),
                    T.StructField("browser", T.StringType()),
                ]
            ),
        ),
        T.StructField(
            "traffic_source",
            T.StructType(
                [T.StructField("source", T.StringType()), T.StructField("medium", T.StringType())]
            ),
        ),
    ]
)

PURCHASE_PATHS = T.StructType(
    [
        T.StructField("purchase_date", T.StringType()),
        T.StructField("days_before_purchase", T.LongType()),
        T.StructField("article_id", T.StringType()),
        T.StructField("section", T.StringType()),
        T.StructField("page_level", T.StringType()),
        T.StructField("user_id", T.StringType()),
    ]
)

ENRICHED_PATHS = T.StructType(
    [
        T.StructField("purchase_date", T.DateType()),
        T.StructField("days_before_purchase", T.LongType()),
        T.StructField("article_id", T.StringType()),
        T.StructField("section", T.StringType()),
        T.StructField("page_level", T.StringType()),
        T.StructField("author", T.StringType()),
        T.StructField("subsection", T.StringType()),
        T.StructField("page_name", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("pub_date", T.DateType()),
    ]
)

STORY_DELTA = T.StructType(
    [
        T.StructField("article_id", T.StringType()),
        T.StructField("page_name", T.StringType()),
        T.StructField("author", T.StringType()),
        T.StructField("pub_date", T.DateType()),
        T.StructField("page_section", T.StringType()),
        T.StructField("subsection", T.StringType()),
        T.StructField("sessions", T.LongType()),
        T.StructField("paths", T.LongType()),
    ]
)

RUNNING_TOTALS = T.StructType(STORY_DELTA.fields + [T.StructField("as_of_date", T.DateType())])

TABLE_VERSIONS = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("dataset", T.StringType()),
        T.StructField("creation_time", T.TimestampType()),
        T.StructField("last_modified_time", T.LongType()),
        T.StructField("row_count", T.LongType()),
    ]
)

STORY_REPORT = T.StructType(
    [
        T.StructField("article_id", T.LongType()),
        T.StructField("full_url", T.StringType()),
        T.StructField("author", T.StringType()),
        T.StructField("publish_date", T.StringType()),
        T.StructField("publish_dow", T.StringType()),
        T.StructField("time_published", T.StringType()),
        T.StructField("page_section", T.StringType()),
        T.StructField("all_sections", T.StringType()),
        T.StructField("subsection", T.StringType()),
        T.StructField("page_level", T.StringType()),
        T.StructField("content_source", T.StringType()),
        T.StructField("pageviews", T.LongType()),
        T.StructField("sessions", T.LongType()),
        T.StructField("users", T.LongType()),
        T.StructField("time_published_24hr", T.LongType()),
        T.StructField("page_name", T.StringType()),
    ]
)

# Tables read from a folder of inputs, by name.
INPUT_SCHEMAS = {
    "web_events": WEB_EVENTS,
    "path_loads": PURCHASE_PATHS,
    "enriched_loads": ENRICHED_PATHS,
    "path_totals": RUNNING_TOTALS,
    "table_versions": TABLE_VERSIONS,
}
