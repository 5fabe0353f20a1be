"""Time column expressions: the lenient clock-time rule, minute keys and period labels.

All expressions assume the session time zone is UTC (see ``roadflow.session.ensure_utc``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A passage time: the first 19 characters must be "yyyy-MM-dd HH:mm:ss".
_PASSAGE_CLOCK = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
# A scheduler run time: as above, with 'T' or a space between date and time.
_RUN_CLOCK = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}\z"
_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _lenient_clock(text: Column, pattern: str) -> Column:
    head = F.substring(text, 1, 19)
    date_part = F.substring(head, 1, 10)
    clock = F.substring(head, 12, 8)
    as_is = F.try_to_timestamp(F.concat(date_part, F.lit(" "), clock), F.lit(_FORMAT))
    # Hour 24 is midnight of the next day; the rest of the clock must still be valid.
    rolled = F.try_to_timestamp(
        F.concat(date_part, F.lit(" 00"), F.substring(clock, 3, 6)), F.lit(_FORMAT)
    ) + F.expr("INTERVAL 1 DAY")
    return (
        F.when(~head.rlike(pattern), F.lit(None).cast("timestamp"))
        .when(F.substring(clock, 1, 2) == "24", rolled)
        .otherwise(as_is)
    )


def clock_time(s: Column | str) -> Column:
    """Event time of a passage: first 19 characters, hour 24 rolls over, bad times null.

    Characters after the 19th (a fraction or a zone suffix) are ignored, never applied.
    """
    return _lenient_clock(_col(s), _PASSAGE_CLOCK)


def run_clock_time(s: Column | str) -> Column:
    """A scheduler run time read like ``clock_time`` but with 'T' or a space separator."""
    return _lenient_clock(_col(s), _RUN_CLOCK)


def minute_key(ts: Column | str) -> Column:
    """The 'yyyyMMddHHmm' key of the minute holding ``ts``."""
    return F.date_format(_col(ts), "yyyyMMddHHmm")


def previous_minute_key(ts: Column | str) -> Column:
    """The key of the minute before the one holding ``ts``."""
    return F.date_format(F.date_trunc("minute", _col(ts)) - F.expr("INTERVAL 1 MINUTE"), "yyyyMMddHHmm")


def minute_key_start(key: Column | str) -> Column:
    """Start of the minute named by a 'yyyyMMddHHmm' key."""
    return F.try_to_timestamp(_col(key), F.lit("yyyyMMddHHmm"))


def hour_label(ts: Column | str) -> Column:
    """'yyyy-MM-dd_HH' of ``ts``."""
    return F.date_format(_col(ts), "yyyy-MM-dd_HH")


def day_label(ts: Column | str) -> Column:
    """'yyyy-MM-dd' of ``ts``."""
    return F.date_format(_col(ts), "yyyy-MM-dd")


def five_minute_start(ts: Column | str) -> Column:
    """Start of the five-minute span holding ``ts``."""
    seconds = F.unix_seconds(_col(ts))
    return F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(300)))


def five_minute_label(start: Column | str) -> Column:
    """'yyyy-MM-dd HH:mm~yyyy-MM-dd HH:mm' of a five-minute span given its start.

    The last span of a day ends at '24:00' of the same date.
    """
    s = _col(start)
    end = F.when(
        F.date_format(s, "HH:mm") == "23:55", F.concat(F.date_format(s, "yyyy-MM-dd"), F.lit(" 24:00"))
    ).otherwise(F.date_format(s + F.expr("INTERVAL 5 MINUTES"), "yyyy-MM-dd HH:mm"))
    return F.concat(F.date_format(s, "yyyy-MM-dd HH:mm"), F.lit("~"), end)


def floor_div(a: Column | str, b: Column | str) -> Column:
    """Integer division of longs rounded down (toward minus infinity).

    ``pmod`` is never negative for a positive divisor, so the numerator below is
    an exact multiple of ``b`` and the quotient is exact below 2**53.
    """
    x, y = _col(a), _col(b)
    return ((x - F.pmod(x, y)) / y).cast("long")
