"""Column expressions: parameter-bag lookups and the scalar cleaning rules.

All of them build Spark built-in expressions (no Python UDFs), so they run
inside whole-stage code generation on the executors.
"""

from storylens.functions.columns import (
    canonical_url,
    clean_section,
    clean_subsection,
    contains_ci,
    days_before,
    epoch_to_timestamp,
    has_plain_date,
    host_only_url,
    is_all_digits,
    iso_text_to_date,
    is_production_url,
    local_datetime,
    local_day,
    markers_pattern,
    nonproduction_marker_hits,
    parse_long_date,
    publish_hour,
    publish_weekday,
    session_key,
    strip_query_string,
)
from storylens.functions.params import param_entry, param_int, param_string
