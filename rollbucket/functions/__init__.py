"""Column functions: zone-safe time buckets and JSON member access."""

from rollbucket.functions.time import (
    UNITS,
    bucket,
    cast_date,
    day_start,
    hour_start,
    month_start,
    ntz_literal,
    week_start,
    year_start,
)
from rollbucket.functions.json import json_bigint, json_member, json_text, json_path

__all__ = [
    "UNITS",
    "bucket",
    "cast_date",
    "day_start",
    "hour_start",
    "month_start",
    "ntz_literal",
    "week_start",
    "year_start",
    "json_bigint",
    "json_member",
    "json_text",
    "json_path",
]
