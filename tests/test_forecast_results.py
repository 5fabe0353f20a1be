"""What training, prediction and the backtest return, on series whose next speed can be learned, and with damaged models.

All series are made up for the tests.
"""

import datetime as dt
import glob
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadflow.operators import features as feat
from roadflow.operators import forecast as fc
from roadflow.plans import forecast

UTC = dt.timezone.utc
START = dt.datetime(2024, 1, 1, tzinfo=UTC)
SPEEDS, CLASSES = [15, 55, 105], [1, 5, 10]


def _series(spark, minutes, noisy_from=None):
    """Cameras whose speeds repeat every three minutes; the second target's turn into a steady 25 from ``noisy_from`` on."""
    rows = []
    for m in range(minutes):
        for p in range(4):
            steady = noisy_from is not None and m >= noisy_from and p == 3
            rows.append((f"cam{p}", START + dt.timedelta(minutes=m), 25 if steady else SPEEDS[(m + p) % 3], 1))
    series = spark.createDataFrame(rows, "camera_id string, minute timestamp, speed_sum long, vehicle_count long")
    links = [("cam0", p, f"cam{p}") for p in range(3)] + [("cam3", 5, "cam3"), ("cam3", 7, "cam1"), ("cam9", 0, "cam1")]
    return series, spark.createDataFrame(links, "target_id string, pos int, camera_id string")


def test_backtest_of_learnable_series(spark, scratch):
    series, links = _series(spark, 8 * 60 + 31)
    first, last = START + dt.timedelta(hours=5), START + dt.timedelta(hours=8)
    rows = {(r.threshold, r.target_id, r.hour.hour): r for r in forecast.backtest(spark, series, links, first, last, (0.8, 1.0), scratch).collect()}
    assert len(rows) == 2 * 3 * 4
    for hour in range(5, 9):
        row = rows[0.8, "cam0", hour]
        assert (row.published, row.model_trained_at.hour, row.scored_minutes) == (True, hour, 60 if hour < 8 else 30)
        # The first label is that of the minute before the series.
        assert row.accuracy == 1.0 and row.labelled_rows == min(355, 60 * hour + 1)
        # An accuracy of exactly the threshold isn't enough, and a target without a series has nothing to learn from.
        assert rows[1.0, "cam0", hour][4:] == (False, None, row.scored_minutes, None)
        assert rows[0.8, "cam9", hour][3:] == (0, False, None, 0, None)
    assert {r.trained for r in spark.read.schema(fc.STORED_MODEL_SCHEMA).parquet(f"{scratch}/models").collect()} == {f"202401010{h}0000" for h in range(5, 9)}


def test_hourly_training_sets_are_those_of_single_runs(spark):
    series, links = _series(spark, 9 * 60)
    first, last = START + dt.timedelta(hours=7), START + dt.timedelta(hours=9)
    got = {(r.trained_at, r.target_id, r.minute, tuple(r.features), r.label) for r in forecast.hourly_training_sets(series, links, first, last).select("trained_at", "target_id", "minute", "features", "label").collect()}
    want = set()
    for hour in (7, 8, 9):
        as_of = START + dt.timedelta(hours=hour)
        want |= {(as_of.replace(tzinfo=None), r.target_id, r.minute, tuple(r.features), r.label) for r in feat.training_set(series, links, as_of, 6).collect()}
    assert got == want and len(want) == 2 * (355 + 355 + 354)


def test_the_last_good_model_stays_in_force(spark):
    schema = "target_id string, trained_at timestamp, accuracy double, path string, camera_order array<string>"
    at = lambda minute: dt.datetime(2024, 1, 1, 10, minute)
    entries = [("a", at(10), 0.9, "p1", ["x"]), ("a", at(20), 0.9, "p2", ["y"]), ("a", at(20), 0.9, "p3", ["z"]), ("b", at(5), 0.9, "p4", ["x"])]
    times = spark.createDataFrame([("a", at(m)) for m in (9, 10, 19, 20, 59)] + [("c", at(30))], "target_id string, minute timestamp")
    got = {(r.target_id, r.minute.minute): r.path for r in fc.models_in_force(spark.createDataFrame(entries, schema), times).collect()}
    assert got == {("a", 9): None, ("a", 10): "p1", ("a", 19): "p1", ("a", 20): "p3", ("a", 59): "p3", ("c", 30): None}


def test_damaged_missing_and_foreign_models(spark, scratch):
    series, links = _series(spark, 400)
    registry, store = f"{scratch}/registry", f"{scratch}/models"
    as_of = START + dt.timedelta(minutes=390)
    for hour in (6, 7):
        forecast.train(spark, series, links, as_of, 6, 0.8, registry, store, START + dt.timedelta(hours=hour))
    request = forecast.request_times(spark, as_of)

    def classes(entries):
        return {r.target_id: r.speed_class for r in forecast.predict(spark, series, links, entries, request, store).collect()}

    entries = spark.read.parquet(registry)
    right = {"cam0": CLASSES[391 % 3], "cam3": CLASSES[(391 + 3) % 3], "cam9": None}
    assert classes(entries) == right
    # The entry names the model, whatever target it was made for: cam0's model needs more features than cam3 has.
    foreign = entries.where("target_id = 'cam0'").withColumn("target_id", F.lit("cam3")).select("target_id", "trained_at", "accuracy", "path", F.array(F.lit("cam3")).alias("camera_order"))
    assert classes(foreign)["cam3"] is None
    for file in glob.glob(f"{store}/trained=20240101070000/*.parquet"):
        with open(file, "wb") as out:
            out.write(b"damaged on purpose for this test")
        os.remove(os.path.join(os.path.dirname(file), f".{os.path.basename(file)}.crc"))
    assert classes(entries) == dict.fromkeys(right)
    assert classes(entries.where("trained_at < '2024-01-01 07:00:00'")) == right
    assert classes(entries.limit(0)) == dict.fromkeys(right)


@pytest.fixture(scope="module")
def data_dir(data_root):
    return os.path.join(data_root, "sf0.1")


def test_fitted_and_evaluated_models_of_the_tables(spark, data_dir):
    sides = forecast.training_split(spark, data_dir).groupBy("target_id").agg(F.count_if(F.col("side") == "train").alias("n"), F.count_if(F.col("side") == "test").alias("tests")).collect()
    models = {r.target_id: r for r in forecast.fit_speed_models(spark, data_dir).collect()}
    assert set(models) == {r.target_id for r in sides if r.n}
    assert all(len(m.coefficients) == 11 * m.num_features and m.num_features % 3 == 0 for m in models.values())
    accuracy = {r.target_id: r for r in forecast.evaluate_speed_models(spark, data_dir).collect()}
    assert {t: r.test_rows for t, r in accuracy.items()} == {r.target_id: r.tests for r in sides if r.n and r.tests}
    trained = {r.target_id: r for r in forecast.train_speed_models(spark, data_dir).collect()}
    assert all(trained[t].accuracy == r.accuracy and trained[t].published == (r.accuracy > 0.8) for t, r in accuracy.items())


def test_every_prediction_run_and_target_has_a_row(spark, data_dir):
    from roadflow.plans.schedule import run_previous_minute

    runs = {r.run_id for r in run_previous_minute(spark, data_dir).where("job_name = 'predict' AND minute_key IS NOT NULL").collect()}
    targets = {r.target_id for r in spark.read.parquet(f"{data_dir}/camera_links.parquet").collect()}
    rows = forecast.forecast_for_runs(spark, data_dir).collect()
    assert {(r.run_id, r.target_id) for r in rows} == {(run, t) for run in runs for t in targets} and len(rows) == len(runs) * len(targets)


def test_fit_reaches_the_maximum_with_one_dimension_less(monkeypatch):
    solve, sizes = np.linalg.solve, set()
    monkeypatch.setattr(np.linalg, "solve", lambda h, g: sizes.add(h.shape) or solve(h, g))
    rng = np.random.default_rng(5)
    x, y = rng.normal(size=(400, 3)), rng.integers(0, 4, 400)
    w = fc.fit_multinomial(x, y, classes=4)
    p = np.exp(x @ w.T)
    p /= p.sum(axis=1, keepdims=True)
    # At the maximum, expected and real sums of the features agree in every class.
    assert np.allclose(p.T @ x, np.eye(4)[y].T @ x, atol=1e-4)
    assert np.allclose(w.sum(axis=0), 0)
    assert sizes == {(9, 9)}


def test_scores_are_computed_once(spark):
    # Classes 4 and 7 share the highest score, and the last vector doesn't fit the model.
    weights = [[0.0, 0.0]] * 11
    weights[4] = weights[7] = [1.0, 2.0]
    model = [v for row in weights for v in row]
    rows = spark.createDataFrame([(model, [1.0, 1.0], 2), (model, [-1.0, 0.0], 2), (model, [1.0], 2)], "coefficients array<double>, features array<double>, n int")
    found = rows.select(fc.predicted_class(F.col("coefficients"), F.col("features"), F.col("n")).alias("c"))
    assert [r.c for r in found.collect()] == [4, 0, None]
    assert found._jdf.queryExecution().optimizedPlan().toString().count("aggregate(") == 1
