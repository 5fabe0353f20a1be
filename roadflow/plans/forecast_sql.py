"""Reference SQL (DuckDB dialect) for the forecast features, labels and registry.

Features are stated densely here (every target, anchor, lag and camera looked
up in the series), unlike the jobs, which spread each sample to its anchors.
"""

_SERIES = """
SELECT camera_id, minute AT TIME ZONE 'UTC' AS minute, speed_sum, vehicle_count,
       CAST(CAST(speed_sum AS FLOAT) / CAST(vehicle_count AS FLOAT) AS DOUBLE) AS v
FROM speed_minutes"""

NEIGHBOUR_SERIES_SQL = f"""
SELECT l.target_id, l.pos, l.camera_id, s.minute, s.speed_sum, s.vehicle_count, s.v AS mean_speed
FROM camera_links l JOIN ({_SERIES}) s ON s.camera_id = l.camera_id"""


def _features(bounds: str) -> str:
    return f"""
WITH s AS ({_SERIES}),
bounds AS ({bounds}),
l AS (SELECT target_id, camera_id, row_number() OVER (PARTITION BY target_id ORDER BY pos) - 1 AS idx,
             count(*) OVER (PARTITION BY target_id) AS k FROM camera_links),
t AS (SELECT DISTINCT target_id, k FROM l),
grid AS (SELECT target_id, k, unnest(generate_series(lo, hi, INTERVAL 1 MINUTE)) AS minute FROM t, bounds),
slots AS (SELECT grid.target_id, grid.minute, r.j, l.camera_id, r.j * grid.k + l.idx AS slot
          FROM grid JOIN l ON l.target_id = grid.target_id, range(0, 3) r(j))
SELECT slots.target_id, slots.minute, list(coalesce(s.v, -1.0) ORDER BY slot) AS features
FROM slots LEFT JOIN s ON s.camera_id = slots.camera_id AND s.minute = slots.minute - to_minutes(2 - slots.j)
GROUP BY slots.target_id, slots.minute"""


LAG_FEATURES_SQL = _features("SELECT min(minute) AS lo, max(minute) AS hi FROM s")

NEXT_MINUTE_LABELS_SQL = f"""
SELECT t.target_id, s.minute - INTERVAL 1 MINUTE AS minute, s.v AS next_speed,
       CAST(least(floor(floor(s.v) / 10), 10) AS DOUBLE) AS label
FROM (SELECT DISTINCT target_id FROM camera_links) t JOIN ({_SERIES}) s ON s.camera_id = t.target_id"""

# Training anchors for as_of 2024-03-07 06:00 and 6 hours: 00:05 to 05:59.
TRAINING_SET_SQL = f"""
SELECT f.target_id, f.minute, f.features, n.label
FROM ({_features("SELECT TIMESTAMP '2024-03-07 00:05:00' AS lo, TIMESTAMP '2024-03-07 05:59:00' AS hi")}) f
JOIN ({NEXT_MINUTE_LABELS_SQL}) n ON n.target_id = f.target_id AND n.minute = f.minute"""

CURRENT_MODELS_SQL = """
SELECT target_id, trained_at AT TIME ZONE 'UTC' AS trained_at, accuracy, path, camera_order FROM (
  SELECT *, row_number() OVER (PARTITION BY target_id ORDER BY trained_at DESC, path DESC) AS rn
  FROM (SELECT DISTINCT * FROM model_registry) r) c
WHERE rn = 1"""
