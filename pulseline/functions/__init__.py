"""Column-level building blocks: pure ``Column -> Column`` expressions that stay
inside whole-stage code generation (no Python evaluation)."""

from pulseline.functions.counters import (
    digits_only_int,
    metrics_by_name,
    metrics_by_position,
    read_counter_text,
)
from pulseline.functions.text import (
    classify_tweet_type,
    classify_work_location,
    hashtags,
    is_job_alert,
    location_or_default,
    mentions,
    names_topic,
)
from pulseline.functions.timeparts import hour_index, hour_parts, parse_instant

__all__ = [
    "classify_tweet_type",
    "classify_work_location",
    "digits_only_int",
    "hashtags",
    "hour_index",
    "hour_parts",
    "is_job_alert",
    "location_or_default",
    "mentions",
    "metrics_by_name",
    "metrics_by_position",
    "names_topic",
    "parse_instant",
    "read_counter_text",
]
