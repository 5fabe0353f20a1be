"""Reference SQL (DuckDB dialect) for the final tables the streaming jobs maintain."""

from roadflow.plans.feed_sql import CAMERA_WINDOWS_SQL, CLEAN_PASSAGES_SQL, WATCH_LIST_HITS_FEED_BATCH_SQL

ROAD_STATE_STREAM_SQL = f"""
WITH e AS (SELECT road_id, speed, CAST(floor(epoch_us(arrival_ts) / 1000000) AS BIGINT) AS sec FROM ({CLEAN_PASSAGES_SQL}) c),
w AS (SELECT road_id, speed, sec + i AS end_sec FROM e, range(1, 31) t(i))
SELECT road_id, make_timestamp(end_sec * 1000000) AS window_end, CAST(sum(speed) AS BIGINT) AS speed_sum,
       count(*) AS vehicle_count, CAST(floor(sum(speed) / count(*)) AS BIGINT) AS avg_speed
FROM w GROUP BY road_id, end_sec"""

ROAD_STATE_VERSIONS_SQL = f"""
SELECT * FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY road_id ORDER BY window_end DESC) AS INTEGER) AS version
  FROM ({ROAD_STATE_STREAM_SQL}) w) v
WHERE version <= 60"""

ROAD_STATE_LATEST_SQL = f"""
SELECT road_id, window_end, speed_sum, vehicle_count, avg_speed FROM ({ROAD_STATE_VERSIONS_SQL}) v WHERE version = 1"""

CAMERA_WINDOWS_STREAM_SQL = CAMERA_WINDOWS_SQL

CAMERA_MINUTE_SERIES_STREAM_SQL = f"""
SELECT camera_id, date_trunc('minute', window_end) AS minute,
       arg_max(speed_sum, window_end) AS speed_sum, arg_max(vehicle_count, window_end) AS vehicle_count
FROM ({CAMERA_WINDOWS_SQL}) w GROUP BY 1, 2"""

SERIES_UPSERT_SQL = f"""
WITH n AS ({CAMERA_MINUTE_SERIES_STREAM_SQL})
SELECT * FROM n
UNION ALL
SELECT s.camera_id, s.minute AT TIME ZONE 'UTC', s.speed_sum, s.vehicle_count FROM speed_minutes s
WHERE NOT EXISTS (SELECT 1 FROM n WHERE n.camera_id = s.camera_id AND n.minute = s.minute AT TIME ZONE 'UTC')"""

WATCH_LIST_HITS_STREAM_SQL = WATCH_LIST_HITS_FEED_BATCH_SQL

CLEAN_PASSAGES_STREAM_SQL = CLEAN_PASSAGES_SQL
