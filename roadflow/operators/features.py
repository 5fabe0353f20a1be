"""Forecast features: neighbour series, lagged mean speeds, next-minute labels, splits.

A target camera's feature vector at anchor minute ``a`` holds, for minutes
``a-2``, ``a-1`` and ``a`` in turn (oldest first), the mean speed of every camera
on its list in list order, or -1.0 where a camera has no sample that minute.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


LAGS = 3
MISSING = -1.0
NUM_CLASSES = 11


def mean_speed(speed_sum="speed_sum", vehicle_count="vehicle_count") -> F.Column:
    """Mean speed computed in single precision, widened to double."""
    s = F.col(speed_sum).cast("float")
    n = F.col(vehicle_count).cast("float")
    # Spark divides floats as doubles; rounding the quotient to float gives the float quotient.
    return (s / n).cast("float").cast("double")


def speed_class(speed: F.Column, classes: int = NUM_CLASSES) -> F.Column:
    """Whole part of the speed divided by 10, remainder dropped, capped at ``classes - 1``."""
    return F.least(F.floor(F.floor(speed) / F.lit(10)), F.lit(classes - 1)).cast("double")


def neighbour_series(series: DataFrame, links: DataFrame) -> DataFrame:
    """Each listing of a camera joined with that camera's minute series, with its mean speed."""
    listed = links.select("target_id", "pos", "camera_id")
    joined = series.join(listed, "camera_id")
    return joined.select(
        "target_id", "pos", "camera_id", "minute", "speed_sum", "vehicle_count", mean_speed().alias("mean_speed")
    )


def list_slots(links: DataFrame) -> DataFrame:
    """(target_id, camera_id, idx, k): a camera's place in its target's list and the list length."""
    by_pos = Window.partitionBy("target_id").orderBy("pos")
    whole = Window.partitionBy("target_id")
    return links.select(
        "target_id",
        "camera_id",
        (F.row_number().over(by_pos) - 1).alias("idx"),
        F.count(F.lit(1)).over(whole).alias("k"),
    )


def _minutes(m: int) -> F.Column:
    return F.make_dt_interval(F.lit(0), F.lit(0), F.lit(m))


def features_at(series: DataFrame, links: DataFrame, anchors: DataFrame, lags: int = LAGS) -> DataFrame:
    """Feature vectors of the targets of ``links`` at ``anchors`` (target_id, minute), one row per anchor.

    Each series row feeds the ``lags`` anchors it is a lag of; contributions are
    gathered per (target, anchor) into a slot map and laid over the anchors, so
    those without any sample get all -1.0. Limit ``series`` to the minutes that anchors need.
    """
    slots = list_slots(links)
    contrib = series.join(slots, "camera_id").select(
        "target_id",
        "k",
        F.explode(F.sequence(F.lit(0), F.lit(lags - 1))).alias("j"),
        "idx",
        "minute",
        mean_speed().alias("v"),
    ).select(
        "target_id",
        (F.col("minute") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(lags - 1) - F.col("j"))).alias("minute"),
        (F.col("j") * F.col("k") + F.col("idx")).alias("slot"),
        "v",
    )
    maps = contrib.groupBy("target_id", "minute").agg(F.map_from_entries(F.collect_list(F.struct("slot", "v"))).alias("m"))
    sizes = links.groupBy("target_id").agg(F.count(F.lit(1)).alias("k"))
    out = anchors.join(sizes, "target_id").join(maps, ["target_id", "minute"], "left")
    feats = F.transform(
        F.sequence(F.lit(0), F.col("k") * lags - 1),
        lambda i: F.coalesce(F.try_element_at(F.col("m"), i), F.lit(MISSING)),
    )
    return out.select("target_id", "minute", feats.alias("features"))


def lag_features(series: DataFrame, links: DataFrame, first, last, lags: int = LAGS) -> DataFrame:
    """Feature vectors of every target for every anchor minute from ``first`` to ``last``."""
    lo = F.lit(first).cast("timestamp")
    hi = F.lit(last).cast("timestamp")
    minutes = F.explode(F.sequence(lo, hi, F.expr("INTERVAL 1 MINUTE"))).alias("minute")
    anchors = links.select("target_id").distinct().select("target_id", minutes)
    needed = series.where((F.col("minute") >= lo - _minutes(lags - 1)) & (F.col("minute") <= hi))
    return features_at(needed, links, anchors, lags)


def feeding_minutes(minutes: DataFrame, lags: int = LAGS) -> DataFrame:
    """The distinct minutes whose samples are in the features of anchors at ``minutes`` (minute)."""
    return minutes.select(
        F.explode(F.sequence(F.col("minute") - _minutes(lags - 1), F.col("minute"), F.expr("INTERVAL 1 MINUTE"))).alias("minute")
    ).distinct()


def next_minute_labels(series: DataFrame, links: DataFrame) -> DataFrame:
    """For each target and minute ``a``: the class of its own mean speed at ``a + 1 minute``."""
    targets = links.select("target_id").distinct()
    own = series.join(targets, series["camera_id"] == targets["target_id"])
    nxt = mean_speed()
    return own.select(
        "target_id",
        (F.col("minute") - F.expr("INTERVAL 1 MINUTE")).alias("minute"),
        nxt.alias("next_speed"),
        speed_class(nxt).alias("label"),
    )


def anchor_range(as_of: dt.datetime, hours: int) -> tuple[dt.datetime, dt.datetime]:
    """Anchors of a training run: labels fall in the ``hours`` before ``as_of``, none after it."""
    return as_of - dt.timedelta(minutes=60 * hours - 5), as_of - dt.timedelta(minutes=1)


def training_set(series: DataFrame, links: DataFrame, as_of: dt.datetime, hours: int = 6) -> DataFrame:
    """Labelled feature rows of every target over the ``hours`` before ``as_of``."""
    first, last = anchor_range(as_of, hours)
    window = series.where(
        (F.col("minute") >= F.lit(first - dt.timedelta(minutes=LAGS - 1))) & (F.col("minute") <= F.lit(as_of))
    )
    feats = lag_features(window, links, first, last)
    labels = next_minute_labels(window, links).where(
        (F.col("minute") >= F.lit(first)) & (F.col("minute") <= F.lit(last))
    )
    return feats.join(labels.select("target_id", "minute", "label"), ["target_id", "minute"])


def split_sides(rows: DataFrame, train_share: float = 0.6, seed: int = 1000) -> DataFrame:
    """Tag each row 'train' or 'test' by a seeded hash of its key.

    The hash depends only on (target_id, minute, seed), never on labels or on how
    the data is partitioned, so the split repeats exactly.
    """
    h = F.xxhash64("target_id", "minute", F.lit(seed)).bitwiseAND(F.lit((1 << 53) - 1))
    u = h.cast("double") / F.lit(float(1 << 53))
    return rows.withColumn("side", F.when(u < F.lit(train_share), F.lit("train")).otherwise(F.lit("test")))
