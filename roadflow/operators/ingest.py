"""Ingest raw feed lines: positional parsing, validation and quarantine.

A passage line holds eight tab-separated fields: day, checkpoint (monitor_id),
camera, plate (car), action time, speed, road and area. Camera lines hold the
camera in field 0 and the speed in field 3.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.functions import clock_time, digits_int, field, is_blank, minute_key, signed_int, split_tabs, zero_pad
from roadflow.sources.schemas import PASSAGE_COLUMNS

# Fields padded with zeros on cleaning, and their widths.
PAD_WIDTHS = {"monitor_id": 4, "camera_id": 5, "area_id": 2}

_FEED_META = ["feed_partition", "feed_offset", "arrival_ts"]


def _with_fields(feed: DataFrame, speed_name: str = "speed_text") -> DataFrame:
    parts = split_tabs("line")
    cols = [
        field(parts, i).alias(speed_name if name == "speed" else name) for i, name in enumerate(PASSAGE_COLUMNS)
    ]
    return feed.select(*_FEED_META, "line", F.size(parts).alias("n_fields"), *cols)


def parse_passage_lines(feed: DataFrame) -> DataFrame:
    """Every feed row split into its eight fields, nothing rejected.

    Missing fields are null, extra ones ignored, text is kept exactly; ``speed``
    is the integer value of ``speed_text`` when it is ASCII digits within int range.
    """
    df = _with_fields(feed)
    return df.select(
        *_FEED_META,
        *[c for c in PASSAGE_COLUMNS if c != "speed"][:5],
        "speed_text",
        digits_int("speed_text").alias("speed"),
        "road_id",
        "area_id",
    )


def reject_reason(df: DataFrame) -> F.Column:
    """The first failed check of a split passage line, or null for a valid line.

    Order: field count, then the first empty field by position, then speed, then time.
    """
    reason = F.when(F.col("n_fields") != 8, F.lit("field_count"))
    for name in PASSAGE_COLUMNS:
        src = "speed_text" if name == "speed" else name
        reason = reason.when(is_blank(src), F.lit(f"missing_{name}"))
    reason = reason.when(digits_int("speed_text").isNull(), F.lit("speed"))
    reason = reason.when(clock_time("action_time").isNull(), F.lit("time"))
    return reason


def _checked(feed: DataFrame) -> DataFrame:
    df = _with_fields(feed)
    return df.withColumn("reject_reason", reject_reason(df))


def _valid_columns() -> list:
    out = [F.col("feed_partition"), F.col("feed_offset")]
    for name in PASSAGE_COLUMNS:
        if name == "speed":
            out.append(digits_int("speed_text").alias("speed"))
        elif name in PAD_WIDTHS:
            out.append(zero_pad(name, PAD_WIDTHS[name]).alias(name))
        else:
            out.append(F.col(name))
    out += [clock_time("action_time").alias("event_ts"), F.col("arrival_ts")]
    return out


def _rejected_columns() -> list:
    return [F.col(c) for c in ("feed_partition", "feed_offset", "arrival_ts", "line", "reject_reason")]


def _pick(checked: DataFrame, keep: F.Column, columns: list) -> DataFrame:
    """Rows of ``checked`` where ``keep`` holds, projected to ``columns``.

    Selecting through a zero- or one-element array (a generator) rather than a
    filter keeps the line split and the validation computed once per row: a
    filter would be pushed below the projection with the split and the time
    parse copied into every branch of the check.
    """
    picked = F.explode(F.when(keep, F.array(F.struct(*columns))).otherwise(F.array()))
    return checked.select(picked.alias("_row")).select("_row.*")


def clean_passages(feed: DataFrame) -> DataFrame:
    """Valid passages, typed, ids padded, with ``event_ts``; each delivery kept."""
    return _pick(_checked(feed), F.col("reject_reason").isNull(), _valid_columns())


def quarantine_passages(feed: DataFrame) -> DataFrame:
    """Invalid feed rows with the reason of their first failed check."""
    return _pick(_checked(feed), F.col("reject_reason").isNotNull(), _rejected_columns())


def judged_passages(feed: DataFrame) -> DataFrame:
    """Feed rows that name a camera, with its padded id, their event time and the reason of their first failed check, if any."""
    df = _checked(feed).where(~is_blank("camera_id"))
    camera = zero_pad("camera_id", PAD_WIDTHS["camera_id"]).alias("camera_id")
    return df.select("feed_partition", "feed_offset", "arrival_ts", camera, clock_time("action_time").alias("event_ts"), "reject_reason")


def split_valid_rejected(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both halves of the validation from one parsed projection."""
    checked = _checked(feed)
    valid = _pick(checked, F.col("reject_reason").isNull(), _valid_columns())
    rejected = _pick(checked, F.col("reject_reason").isNotNull(), _rejected_columns())
    return valid, rejected


def passages_by_declared_schema(feed: DataFrame, time_col: str | None = None, keep: list | None = None) -> DataFrame:
    """Feed lines read the way the passage table's declared schema reads them.

    Fields by tab position, missing ones null, extra ones ignored; ``speed`` is an
    int for an optional minus sign then digits within int range, else null; other
    text unchanged. ``time`` is ``time_col`` when given (a landed minute key), else
    the landing minute of ``arrival_ts``.
    """
    parts = split_tabs("line")
    cols = []
    for i, name in enumerate(PASSAGE_COLUMNS):
        c = field(parts, i)
        cols.append((signed_int(c) if name == "speed" else c).alias(name))
    time = F.col(time_col) if time_col else minute_key("arrival_ts")
    return feed.select(*cols, time.alias("time"), *(keep or []))


def parse_camera_lines(feed: DataFrame) -> DataFrame:
    """Camera events: field 0 the camera, field 3 the speed; unusable lines skipped."""
    parts = split_tabs("line")
    df = feed.select(
        *_FEED_META,
        F.size(parts).alias("n_fields"),
        field(parts, 0).alias("camera_id"),
        digits_int(field(parts, 3)).alias("speed"),
    )
    return df.where(
        (F.col("n_fields") >= 4) & (F.length("camera_id") > 0) & F.col("speed").isNotNull()
    ).select(*_FEED_META, "camera_id", "speed")
