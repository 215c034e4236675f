"""Column expressions used across the library. All are built-in Spark
functions, so they run inside whole-stage code generation."""

from menulytics.functions.payload import (
    event_time_kind,
    json_int,
    json_string,
    json_text,
    marked_payload,
    parse_marked,
    reject_reason,
)
from menulytics.functions.text import (
    form_decode,
    format_uid,
    rounded_ratio,
    uid_class,
)
from menulytics.functions.timefn import (
    parse_event_time,
    utc_date,
    utc_day_of_week,
    utc_hour,
    utc_month,
    utc_week,
    wire_time_text,
    zone_hour,
)

__all__ = [
    "event_time_kind",
    "form_decode",
    "format_uid",
    "json_int",
    "json_string",
    "json_text",
    "parse_event_time",
    "marked_payload",
    "parse_marked",
    "reject_reason",
    "rounded_ratio",
    "uid_class",
    "utc_date",
    "utc_day_of_week",
    "utc_hour",
    "utc_month",
    "utc_week",
    "wire_time_text",
    "zone_hour",
]
