"""Column expressions shared by the operators (all JVM-side, no Python UDFs)."""

from roadflow.functions.text import (
    digits_int,
    field,
    is_blank,
    signed_int,
    split_tabs,
    zero_pad,
)
from roadflow.functions.times import (
    clock_time,
    day_label,
    five_minute_label,
    five_minute_start,
    floor_div,
    hour_label,
    minute_key,
    minute_key_start,
    previous_minute_key,
    run_clock_time,
)

__all__ = [
    "clock_time",
    "day_label",
    "digits_int",
    "field",
    "five_minute_label",
    "five_minute_start",
    "floor_div",
    "hour_label",
    "is_blank",
    "minute_key",
    "minute_key_start",
    "previous_minute_key",
    "run_clock_time",
    "signed_int",
    "split_tabs",
    "zero_pad",
]
