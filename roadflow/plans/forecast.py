"""Forecast jobs: features, labels, training with gated publication, and prediction."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType, TimestampType

from roadflow.functions import run_clock_time
from roadflow.operators import features as feat
from roadflow.operators import forecast as fc
from roadflow.session import ensure_utc, materialize, run_folder
from roadflow.sinks.tables import path_exists, upsert_by_key
from roadflow.sources import (
    read_camera_links,
    read_job_runs,
    read_model_registry,
    read_speed_minutes,
    table_path,
)

AS_OF = dt.datetime(2024, 3, 7, 6, 0, 0, tzinfo=dt.timezone.utc)
STREAM_AS_OF = dt.datetime(2024, 3, 7, 12, 0, 0, tzinfo=dt.timezone.utc)
HOURS = 6
THRESHOLD = 0.8
SEED = 1000
TRAIN_SHARE = 0.6

PREDICTION_SCHEMA = StructType(
    [
        StructField("as_of", TimestampType()),
        StructField("target_id", StringType()),
        StructField("speed_class", IntegerType()),
        StructField("day", StringType()),
    ]
)


def _series(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_speed_minutes(spark, table_path(data_dir, "speed_minutes"))


def _links(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_camera_links(spark, table_path(data_dir, "camera_links"))


def neighbour_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each target's neighbour cameras with their minute series and mean speeds."""
    return feat.neighbour_series(_series(spark, data_dir), _links(spark, data_dir))


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature vectors of every target for every minute the series store spans."""
    series = _series(spark, data_dir)
    first, last = series.agg(F.min("minute"), F.max("minute")).first()
    return feat.lag_features(series, _links(spark, data_dir), first, last)


def next_minute_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The speed class each target shows in the minute after each anchor."""
    return feat.next_minute_labels(_series(spark, data_dir), _links(spark, data_dir))


def training_set(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF, hours: int = HOURS) -> DataFrame:
    """Labelled feature rows of the ``hours`` before ``as_of``."""
    return feat.training_set(_series(spark, data_dir), _links(spark, data_dir), as_of, hours)


def training_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled rows tagged 'train' (about 60%) or 'test', repeatably."""
    rows = feat.split_sides(training_set(spark, data_dir), TRAIN_SHARE, SEED)
    return rows.select("target_id", "minute", "label", "side")


def _fit(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    sides = feat.split_sides(rows, TRAIN_SHARE, SEED)
    models = fc.fit_models(sides.where(F.col("side") == "train"))
    return sides, models


def fit_speed_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-target multinomial logistic coefficients fitted on the training rows."""
    return _fit(training_set(spark, data_dir))[1]


def evaluate_speed_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out accuracy of each target's model on its test rows."""
    sides, models = _fit(training_set(spark, data_dir))
    return fc.evaluate(sides.where(F.col("side") == "test"), materialize(models))


def current_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each target's newest registry entry."""
    ensure_utc(spark)
    return fc.current_models(read_model_registry(spark, table_path(data_dir, "model_registry")).distinct())


def trained_models(rows: DataFrame, *runs: str) -> tuple[DataFrame, DataFrame]:
    """Fit and test models on labelled ``rows``, by target and, if named, training run.

    Returns the models, and for each target with rows (labelled_rows, accuracy).
    """
    rows = materialize(rows)
    sides = feat.split_sides(rows, TRAIN_SHARE, SEED)
    models = materialize(fc.fit_models(sides.where(F.col("side") == "train"), *runs))
    metrics = fc.evaluate(sides.where(F.col("side") == "test"), models, *runs).drop("test_rows")
    labelled = rows.groupBy("target_id", *runs).agg(F.count(F.lit(1)).alias("labelled_rows"))
    return models, materialize(labelled.join(metrics, ["target_id", *runs], "left"))


def registry_entries(models: DataFrame, links: DataFrame, model_root: str) -> DataFrame:
    """Registry rows of models (target_id, trained_at, accuracy) in the store at ``model_root``."""
    listed = F.array_sort(F.collect_list(F.struct("pos", "camera_id")))
    order = links.groupBy("target_id").agg(F.transform(listed, lambda e: e["camera_id"]).alias("camera_order"))
    entries = models.join(order, "target_id").withColumn("path", fc.saved_path(model_root))
    return entries.select("target_id", "trained_at", "accuracy", "path", "camera_order")


def train(
    spark: SparkSession,
    series: DataFrame,
    links: DataFrame,
    as_of: dt.datetime,
    hours: int,
    threshold: float,
    registry_path: str,
    model_root: str,
    published_at: dt.datetime | None = None,
) -> DataFrame:
    """Fit, evaluate and publish one model per target; returns (target_id, labelled_rows, accuracy, published).

    Models with hold-out accuracy strictly above ``threshold`` are saved in the store at
    ``model_root`` and appended to the registry; other targets' entries stay.
    """
    models, metrics = trained_models(feat.training_set(series, links, as_of, hours))
    result = links.select("target_id").distinct().join(metrics, "target_id", "left").select(
        "target_id",
        F.coalesce("labelled_rows", F.lit(0)).cast("long").alias("labelled_rows"),
        "accuracy",
        fc.publish_gate(F.col("accuracy"), threshold).alias("published"),
    )
    stamp = (published_at or dt.datetime.now(dt.timezone.utc)).replace(microsecond=0)
    passing = result.where("published").select("target_id", "accuracy", F.lit(stamp).cast("timestamp").alias("trained_at"))
    fc.save_models(models.join(passing, "target_id"), model_root)
    registry_entries(passing, links, model_root).write.mode("append").parquet(registry_path)
    return result


def _own_registry(spark: SparkSession, data_dir: str, path: str) -> str:
    """The registry at ``path``; a new one starts as a copy of the stored one."""
    if not path_exists(spark, path):
        stored = read_model_registry(spark, table_path(data_dir, "model_registry"))
        stored.withColumn("path", resolve(F.col("path"), data_dir)).write.parquet(path)
    return path


def train_speed_models(
    spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF, registry: str | None = None, models: str | None = None
) -> DataFrame:
    """The training job: fit per target, publish models whose accuracy exceeds 0.8.

    Published models are saved under ``models`` and entered in the registry at ``registry``,
    where ``predict_speed_class`` finds them. By default both are new.
    """
    ensure_utc(spark)
    run = run_folder(spark, "train")
    return train(
        spark, _series(spark, data_dir), _links(spark, data_dir), as_of, HOURS, THRESHOLD,
        _own_registry(spark, data_dir, registry or f"{run}/registry"), models or f"{run}/models",
    )


def resolve(path_col: F.Column, base: str) -> F.Column:
    """Registry paths relative to ``base`` (the folder holding the registry), absolute ones unchanged."""
    absolute = path_col.startswith("/") | path_col.rlike("^[A-Za-z][A-Za-z0-9+.-]*:")
    return F.when(absolute, path_col).otherwise(F.concat(F.lit(base.rstrip("/") + "/"), path_col))


def forecast(spark: SparkSession, series: DataFrame, requests: DataFrame, model_root: str) -> DataFrame:
    """Add ``speed_class``, that of the minute after ``minute``, to ``requests`` (target_id, minute, path, camera_order).

    Features follow the registry entry's camera order for the three minutes ending at the request.
    Targets with the same order share them. Without an entry or a loadable model, the class is null.
    """
    requests = materialize(requests.withColumn("cameras", F.to_json("camera_order")))
    lists = requests.select("cameras", "camera_order").where("cameras IS NOT NULL").distinct()
    order = lists.select(F.col("cameras").alias("target_id"), F.posexplode("camera_order").alias("pos", "camera_id"))
    anchors = requests.select(F.col("cameras").alias("target_id"), "minute").distinct()
    recent = series.join(feat.feeding_minutes(requests.select("minute")), "minute", "left_semi")
    features = feat.features_at(recent, order, anchors).withColumnRenamed("target_id", "cameras")
    models = fc.load_models(spark, model_root, requests.where("path IS NOT NULL"))
    found = requests.join(models, "path", "left").join(features, ["cameras", "minute"], "left")
    scored = fc.predicted_class(F.col("coefficients"), F.col("features"), F.col("num_features"))
    return found.withColumn("speed_class", scored).drop("cameras", "coefficients", "num_features", "features")


def predict(spark: SparkSession, series: DataFrame, links: DataFrame, registry: DataFrame, as_ofs: DataFrame, model_root: str) -> DataFrame:
    """Speed class of the minute after each request time in ``as_ofs`` (as_of), for every target of ``links``.

    Each target uses its current registry entry. Targets with no entry or no loadable model get null.
    """
    targets = links.select("target_id").distinct().join(fc.current_models(registry.distinct()), "target_id", "left")
    # Every target is wanted at every time, which is what the result holds.
    requests = targets.crossJoin(as_ofs.select(F.col("as_of").alias("minute")).distinct())
    return forecast(spark, series, requests, model_root).select(F.col("minute").alias("as_of"), "target_id", "speed_class")


def write_predictions(spark: SparkSession, preds: DataFrame, path: str) -> None:
    """Upsert predictions keyed by (as_of, target_id) into a day-partitioned table.

    A rerun for a request time replaces that time's rows; only the days holding
    the request times are rewritten.
    """
    rows = preds.withColumn("day", F.date_format("as_of", "yyyy-MM-dd"))
    upsert_by_key(spark, rows, path, ["as_of", "target_id"], "day", PREDICTION_SCHEMA)


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(PREDICTION_SCHEMA).parquet(path).drop("day")


def request_times(spark: SparkSession, *times: dt.datetime) -> DataFrame:
    return spark.createDataFrame([(time,) for time in times], "as_of timestamp")


def _predict_job(
    spark: SparkSession, data_dir: str, series: DataFrame, as_ofs: DataFrame, out: str, registry: str | None = None, models: str | None = None
) -> DataFrame:
    entries = read_model_registry(spark, registry or table_path(data_dir, "model_registry"))
    entries = entries.withColumn("path", resolve(F.col("path"), data_dir))
    preds = predict(spark, series, _links(spark, data_dir), entries, as_ofs, models or f"{data_dir.rstrip('/')}/models")
    write_predictions(spark, preds, out)
    return read_predictions(spark, out).join(as_ofs, "as_of", "left_semi")


def predict_speed_class(
    spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF, registry: str | None = None, predictions: str | None = None,
    models: str | None = None,
) -> DataFrame:
    """The prediction job: each target's class for the minute after ``as_of``, filed under ``as_of``.

    ``registry`` and ``models`` are those that training maintains, by default the stored registry and the
    folder ``models`` beside it; ``predictions`` is the table to update, by default a new one.
    """
    ensure_utc(spark)
    out = predictions or run_folder(spark, "predictions")
    return _predict_job(spark, data_dir, _series(spark, data_dir), request_times(spark, as_of), out, registry, models)


def forecast_for_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every scheduled prediction run: one class per run and target, for the run's own minute."""
    ensure_utc(spark)
    runs = read_job_runs(spark, table_path(data_dir, "job_runs")).where(F.col("job_name") == "predict")
    runs = runs.select("run_id", F.date_trunc("minute", run_clock_time("run_time")).alias("as_of")).where(
        F.col("as_of").isNotNull()
    )
    preds = _predict_job(spark, data_dir, _series(spark, data_dir), runs.select("as_of").distinct(), run_folder(spark, "predictions"))
    return runs.join(preds, "as_of").select("run_id", "as_of", "target_id", "speed_class")


BACKTEST_FIRST = dt.datetime(2024, 3, 6, 6, 0, 0, tzinfo=dt.timezone.utc)
BACKTEST_LAST = dt.datetime(2024, 3, 7, 5, 0, 0, tzinfo=dt.timezone.utc)


def hourly_training_sets(series: DataFrame, links: DataFrame, first: dt.datetime, last: dt.datetime, hours: int = HOURS) -> DataFrame:
    """The training sets of every full hour from ``first`` to ``last``, as (trained_at, target_id, minute, features, label).

    Features and labels are computed once and dealt to the hours whose window holds them.
    """
    earliest, _ = feat.anchor_range(first, hours)
    _, latest = feat.anchor_range(last, hours)
    labels = feat.next_minute_labels(series, links).where(F.col("minute").between(F.lit(earliest), F.lit(latest)))
    rows = feat.lag_features(series, links, earliest, latest).join(labels.select("target_id", "minute", "label"), ["target_id", "minute"])
    # anchor_range, seen from the anchor: the first and the last time whose training takes it.
    soonest, newest = (last - latest).total_seconds() // 60, (first - earliest).total_seconds() // 60
    after = lambda minutes: F.col("minute") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(int(minutes)))
    begin = F.date_trunc("hour", after(soonest + 59))
    times = F.explode(F.sequence(begin, F.greatest(begin, F.date_trunc("hour", after(newest))), F.expr("INTERVAL 1 HOUR")))
    dealt = rows.select(times.alias("trained_at"), "*")
    return dealt.where(F.col("trained_at").between(F.lit(first), F.lit(last)) & (F.col("trained_at") <= after(newest)))


def backtest(
    spark: SparkSession, series: DataFrame, links: DataFrame, first: dt.datetime, last: dt.datetime, thresholds: tuple[float, ...], root: str
) -> DataFrame:
    """Replay hourly training, gated publication and a forecast for each minute, once for each threshold.

    Each hour's models are fitted and saved once. Every threshold has a registry of its own, at
    ``<root>/registry/threshold=<t>``, and forecasts take the model that was the newest there at their minute.
    Returns one row per threshold, target and hour: what was published, the model in force, and the share of
    right forecasts among the minutes whose next speed is known.
    """
    models, metrics = trained_models(hourly_training_sets(series, links, first, last), "trained_at")
    targets = links.select("target_id").distinct()
    hours = F.explode(F.sequence(F.lit(first).cast("timestamp"), F.lit(last).cast("timestamp"), F.expr("INTERVAL 1 HOUR")))
    grid = targets.select("target_id", hours.alias("trained_at")).join(metrics, ["target_id", "trained_at"], "left")
    grid = materialize(grid.select("target_id", "trained_at", F.coalesce("labelled_rows", F.lit(0)).cast("long").alias("labelled_rows"), "accuracy"))
    store = f"{root}/models"
    fc.save_models(models.join(grid.where(fc.publish_gate(F.col("accuracy"), min(thresholds))), ["target_id", "trained_at"], "left_semi"), store)

    minutes = F.explode(F.sequence(F.lit(0), F.lit(59)))
    asked = grid.select("target_id", F.col("trained_at").alias("hour"), minutes.alias("m"))
    asked = asked.select("target_id", "hour", (F.col("hour") + F.make_dt_interval(F.lit(0), F.lit(0), F.col("m"))).alias("minute"))
    labels = feat.next_minute_labels(series, links).select("target_id", "minute", "label")
    replays = []
    for threshold in thresholds:
        registry = f"{root}/registry/threshold={threshold}"
        published = grid.withColumn("published", fc.publish_gate(F.col("accuracy"), threshold))
        registry_entries(published.where("published"), links, store).write.mode("append").parquet(registry)
        in_force = fc.models_in_force(read_model_registry(spark, registry), asked)
        known = F.col("label").isNotNull()
        right = F.coalesce((F.col("speed_class").cast("double") == F.col("label")).cast("double"), F.lit(0.0))
        scored = forecast(spark, series, in_force, store).join(labels, ["target_id", "minute"], "left").groupBy("target_id", "hour").agg(
            F.max("trained_at").alias("model_trained_at"),
            F.count_if(known).alias("scored_minutes"),
            F.avg(F.when(known & F.col("path").isNotNull(), right)).alias("accuracy"),
        )
        hourly = published.select("target_id", F.col("trained_at").alias("hour"), "labelled_rows", "published")
        replays.append(hourly.join(scored, ["target_id", "hour"]).select(F.lit(threshold).alias("threshold"), "*"))
    columns = ("threshold", "target_id", "hour", "labelled_rows", "published", "model_trained_at", "scored_minutes", "accuracy")
    return reduce(DataFrame.unionByName, replays).select(*columns)


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well a day's hourly models foretell speeds, with the usual accuracy gate and with none."""
    ensure_utc(spark)
    return backtest(
        spark, _series(spark, data_dir), _links(spark, data_dir), BACKTEST_FIRST, BACKTEST_LAST, (THRESHOLD, 0.0), run_folder(spark, "backtest")
    )


def train_from_camera_feed(spark: SparkSession, data_dir: str, as_of: dt.datetime = STREAM_AS_OF) -> DataFrame:
    """Train on the series store brought up to date by the camera stream."""
    from roadflow.plans.streams import current_series, read_series_store

    ensure_utc(spark)
    run = run_folder(spark, "train_from_feed")
    series = read_series_store(spark, current_series(spark, data_dir, run))
    return train(
        spark, series, _links(spark, data_dir), as_of, HOURS, THRESHOLD,
        _own_registry(spark, data_dir, f"{run}/registry"), f"{run}/models",
    )


def forecast_from_streams(spark: SparkSession, data_dir: str, as_of: dt.datetime = STREAM_AS_OF) -> DataFrame:
    """Predict from the series store brought up to date by the camera stream, with the current models."""
    from roadflow.plans.streams import current_series, read_series_store

    ensure_utc(spark)
    run = run_folder(spark, "forecast_from_streams")
    series = read_series_store(spark, current_series(spark, data_dir, run))
    return _predict_job(spark, data_dir, series, request_times(spark, as_of), f"{run}/predictions")
