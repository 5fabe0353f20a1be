"""Forecast features, labels and registry reads agree with their reference SQL."""

import os

import pytest

from roadflow.plans import forecast, forecast_sql
from tests.compare import assert_same_rows, duck

CASES = {
    "neighbour_series": forecast_sql.NEIGHBOUR_SERIES_SQL,
    "lag_features": forecast_sql.LAG_FEATURES_SQL,
    "next_minute_labels": forecast_sql.NEXT_MINUTE_LABELS_SQL,
    "training_set": forecast_sql.TRAINING_SET_SQL,
    "current_models": forecast_sql.CURRENT_MODELS_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    assert_same_rows(getattr(forecast, name)(spark, data_dir), duck(data_dir), CASES[name])


def test_split_is_repeatable_and_near_sixty_percent(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.1")
    a = forecast.training_split(spark, data_dir)
    b = forecast.training_split(spark, data_dir).repartition(7)
    rows = {(r.target_id, r.minute): r.side for r in a.collect()}
    assert rows == {(r.target_id, r.minute): r.side for r in b.collect()}
    assert len(rows) >= 1000
    share = sum(v == "train" for v in rows.values()) / len(rows)
    assert abs(share - 0.6) <= 0.03
