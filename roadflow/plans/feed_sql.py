"""Reference SQL (DuckDB dialect) stating what the feed, schedule and landing jobs return."""

from roadflow.plans.history_sql import _EVENT_TS

# Feed lines split on every tab (empty fields kept) with their field count.
_SPLIT = """
SELECT feed_partition, feed_offset, arrival_ts AT TIME ZONE 'UTC' AS arrival_ts, line,
       string_split(line, chr(9)) AS p, len(string_split(line, chr(9))) AS n
FROM passage_feed"""

_FIELDS = """
p[1] AS day, p[2] AS monitor_id, p[3] AS camera_id, p[4] AS car, p[5] AS action_time, p[6] AS speed_text,
p[7] AS road_id, p[8] AS area_id"""

_DIGITS_INT = "CASE WHEN regexp_full_match({0}, '[0-9]+') THEN TRY_CAST({0} AS INTEGER) END"

_CHECKED = f"""
WITH s AS ({_SPLIT}), f AS (SELECT *, {_FIELDS} FROM s)
SELECT *,
  CASE WHEN n <> 8 THEN 'field_count'
       WHEN coalesce(day, '') = '' THEN 'missing_day'
       WHEN coalesce(monitor_id, '') = '' THEN 'missing_monitor_id'
       WHEN coalesce(camera_id, '') = '' THEN 'missing_camera_id'
       WHEN coalesce(car, '') = '' THEN 'missing_car'
       WHEN coalesce(action_time, '') = '' THEN 'missing_action_time'
       WHEN coalesce(speed_text, '') = '' THEN 'missing_speed'
       WHEN coalesce(road_id, '') = '' THEN 'missing_road_id'
       WHEN coalesce(area_id, '') = '' THEN 'missing_area_id'
       WHEN {_DIGITS_INT.format('speed_text')} IS NULL THEN 'speed'
       WHEN ({_EVENT_TS}) IS NULL THEN 'time'
  END AS reject_reason,
  {_EVENT_TS} AS event_ts
FROM f"""


def _pad(c: str, w: int) -> str:
    return f"CASE WHEN length({c}) >= {w} THEN {c} ELSE lpad({c}, {w}, '0') END"


CLEAN_PASSAGES_SQL = f"""
SELECT feed_partition, feed_offset, day, {_pad('monitor_id', 4)} AS monitor_id, {_pad('camera_id', 5)} AS camera_id,
       car, action_time, {_DIGITS_INT.format('speed_text')} AS speed, road_id, {_pad('area_id', 2)} AS area_id,
       event_ts, arrival_ts
FROM ({_CHECKED}) c WHERE reject_reason IS NULL"""

QUARANTINE_PASSAGES_SQL = f"""
SELECT feed_partition, feed_offset, arrival_ts, line, reject_reason FROM ({_CHECKED}) c WHERE reject_reason IS NOT NULL"""

PARSE_PASSAGE_LINES_SQL = f"""
SELECT feed_partition, feed_offset, arrival_ts, day, monitor_id, camera_id, car, action_time, speed_text,
       {_DIGITS_INT.format('speed_text')} AS speed, road_id, area_id
FROM (SELECT *, {_FIELDS} FROM ({_SPLIT}) s) f"""

_CAMERA = f"""
SELECT feed_partition, feed_offset, arrival_ts, camera_id, speed FROM (
  SELECT feed_partition, feed_offset, arrival_ts AT TIME ZONE 'UTC' AS arrival_ts,
         len(string_split(line, chr(9))) AS n, string_split(line, chr(9))[1] AS camera_id,
         {_DIGITS_INT.format("string_split(line, chr(9))[4]")} AS speed
  FROM camera_feed) c
WHERE n >= 4 AND length(camera_id) > 0 AND speed IS NOT NULL"""

PARSE_CAMERA_LINES_SQL = _CAMERA

FLOW_BY_MINUTE_SQL = f"""
SELECT strftime(event_ts, '%Y%m%d%H%M') AS period, camera_id, count(*) AS flow
FROM ({CLEAN_PASSAGES_SQL}) c GROUP BY 1, 2"""

CAMERA_SPEED_SQL = f"""
SELECT camera_id, CAST(sum(speed) AS BIGINT) AS speed_sum, count(*) AS vehicle_count FROM ({_CAMERA}) c GROUP BY 1"""

CAMERA_WINDOWS_SQL = f"""
WITH e AS (SELECT camera_id, speed, CAST(floor(epoch_us(arrival_ts) / 10000000) AS BIGINT) AS step FROM ({_CAMERA}) c),
w AS (SELECT camera_id, speed, (step + i) * 10000000 AS end_us FROM e, range(1, 3) t(i))
SELECT camera_id, make_timestamp(end_us) AS window_end, CAST(sum(speed) AS BIGINT) AS speed_sum, count(*) AS vehicle_count
FROM w GROUP BY camera_id, end_us"""

SPEED_PROFILE_CAMERA_FEED_SQL = f"""
SELECT strftime(arrival_ts, '%Y-%m-%d_%H') AS period, camera_id, avg(CAST(speed AS DOUBLE)) AS avg_speed,
       CAST(max(speed) AS DOUBLE) AS max_speed, CAST(min(speed) AS DOUBLE) AS min_speed
FROM ({CLEAN_PASSAGES_SQL}) c GROUP BY 1, 2"""

WATCH_LIST_HITS_FEED_BATCH_SQL = f"""
SELECT feed_partition, feed_offset, arrival_ts, day, monitor_id, camera_id, car, action_time, speed_text AS speed,
       road_id, area_id
FROM (SELECT *, {_FIELDS} FROM ({_SPLIT}) s) f
WHERE n >= 4 AND EXISTS (
  SELECT 1 FROM watch_list w
  WHERE w.car IS NOT NULL AND w.car = f.car
    AND (w.listed_at IS NULL OR w.listed_at AT TIME ZONE 'UTC' <= f.arrival_ts))"""

# A scheduler run time: first 19 characters, 'T' or a space between date and time.
_RUN_TS = """
CASE WHEN regexp_full_match(substr(run_time, 1, 19), '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN
  CASE WHEN substr(run_time, 12, 2) = '24'
       THEN try_strptime(substr(run_time, 1, 10) || ' 00' || substr(run_time, 14, 6), '%Y-%m-%d %H:%M:%S') + INTERVAL 1 DAY
       ELSE try_strptime(substr(run_time, 1, 10) || ' ' || substr(run_time, 12, 8), '%Y-%m-%d %H:%M:%S') END
END"""

RUN_PREVIOUS_MINUTE_SQL = f"""
SELECT run_id, job_name, run_time,
       strftime(date_trunc('minute', {_RUN_TS}) - INTERVAL 1 MINUTE, '%Y%m%d%H%M') AS minute_key
FROM job_runs"""

TOP_ROADS_FOR_RUNS_SQL = f"""
WITH runs AS (
  SELECT run_id, strptime(minute_key, '%Y%m%d%H%M') AS bucket FROM ({RUN_PREVIOUS_MINUTE_SQL}) r
  WHERE job_name = 'top_roads' AND minute_key IS NOT NULL
), flow AS (
  SELECT strptime(time, '%Y%m%d%H%M') AS bucket,
         CASE WHEN length(area_id) >= 2 THEN area_id ELSE lpad(area_id, 2, '0') END AS area_id, road_id, count(*) AS flow
  FROM passage_history
  WHERE road_id IS NOT NULL AND road_id <> '' AND area_id IS NOT NULL AND area_id <> ''
  GROUP BY 1, 2, 3
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY bucket, area_id ORDER BY flow DESC, road_id) AS INTEGER) AS rank FROM flow
)
SELECT runs.run_id, ranked.* FROM runs JOIN ranked USING (bucket) WHERE rank <= 3"""

LAND_PASSAGE_FEED_SQL = """
SELECT strftime(arrival_ts AT TIME ZONE 'UTC', '%Y%m%d%H%M') AS time, line, feed_partition, feed_offset,
       arrival_ts AT TIME ZONE 'UTC' AS arrival_ts
FROM passage_feed"""

LANDED_PARTITIONS_SQL = f"SELECT time, count(*) AS records FROM ({LAND_PASSAGE_FEED_SQL}) l GROUP BY time"

_DECLARED = """
SELECT p[1] AS day, p[2] AS monitor_id, p[3] AS camera_id, p[4] AS car, p[5] AS action_time,
       CASE WHEN regexp_full_match(p[6], '-?[0-9]+') THEN TRY_CAST(p[6] AS INTEGER) END AS speed,
       p[7] AS road_id, p[8] AS area_id, time
FROM (SELECT string_split(line, chr(9)) AS p, strftime(arrival_ts AT TIME ZONE 'UTC', '%Y%m%d%H%M') AS time
      FROM passage_feed) f"""

COMPACT_ALL_MINUTES_SQL = _DECLARED

COMPACT_PREVIOUS_MINUTE_SQL = f"SELECT * FROM ({_DECLARED}) d WHERE time = '202403070830'"

TOP_ROADS_FROM_FEED_SQL = f"""
WITH flow AS (
  SELECT strptime(time, '%Y%m%d%H%M') AS bucket,
         CASE WHEN length(area_id) >= 2 THEN area_id ELSE lpad(area_id, 2, '0') END AS area_id, road_id, count(*) AS flow
  FROM ({_DECLARED}) d
  WHERE road_id IS NOT NULL AND road_id <> '' AND area_id IS NOT NULL AND area_id <> ''
  GROUP BY 1, 2, 3
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY bucket, area_id ORDER BY flow DESC, road_id) AS INTEGER) AS rank FROM flow
)
SELECT * FROM ranked WHERE rank <= 3"""

# The last ranking of a minute sees its landed lines if a compaction came before or at the same second.
SCHEDULED_MINUTE_JOBS_SQL = f"""
WITH runs AS (
  SELECT job_name, {_RUN_TS} AS ran_at, strftime(date_trunc('minute', {_RUN_TS}) - INTERVAL 1 MINUTE, '%Y%m%d%H%M') AS time
  FROM job_runs WHERE job_name IN ('compact', 'top_roads') AND {_RUN_TS} IS NOT NULL
), minutes AS (
  SELECT time, min(ran_at) FILTER (WHERE job_name = 'compact') <= max(ran_at) FILTER (WHERE job_name = 'top_roads') AS sees_landed
  FROM runs GROUP BY time HAVING count(*) FILTER (WHERE job_name = 'top_roads') > 0
), passages AS (
  SELECT time, area_id, road_id FROM ({_DECLARED}) d
  WHERE time IN (SELECT time FROM minutes WHERE sees_landed)
  UNION ALL
  SELECT time, area_id, road_id FROM passage_history h
  WHERE time IN (SELECT time FROM minutes WHERE sees_landed IS NOT TRUE OR time NOT IN (SELECT time FROM ({_DECLARED}) d))
), flow AS (
  SELECT strptime(time, '%Y%m%d%H%M') AS bucket,
         CASE WHEN length(area_id) >= 2 THEN area_id ELSE lpad(area_id, 2, '0') END AS area_id, road_id, count(*) AS flow
  FROM passages
  WHERE road_id IS NOT NULL AND road_id <> '' AND area_id IS NOT NULL AND area_id <> ''
  GROUP BY 1, 2, 3
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY bucket, area_id ORDER BY flow DESC, road_id) AS INTEGER) AS rank FROM flow
)
SELECT * FROM ranked WHERE rank <= 3"""

# Each minute's lines after the repair: the landed ones, else those stored before.
REPAIR_MISSED_MINUTES_SQL = f"""
WITH landed AS (SELECT * FROM ({_DECLARED}) d), compacted AS (
  SELECT minute_key AS time FROM ({RUN_PREVIOUS_MINUTE_SQL}) r WHERE job_name = 'compact' AND minute_key IS NOT NULL
), passages AS (
  SELECT time, area_id, road_id FROM landed
  UNION ALL SELECT time, area_id, road_id FROM passage_history h WHERE time NOT IN (SELECT time FROM landed)
), minutes AS (
  SELECT strptime(time, '%Y%m%d%H%M') AS minute, count(*) AS passages,
         time IN (SELECT time FROM landed) AND time NOT IN (SELECT time FROM compacted) AS compacted
  FROM passages GROUP BY time
), flow AS (
  SELECT strptime(time, '%Y%m%d%H%M') AS bucket,
         CASE WHEN length(area_id) >= 2 THEN area_id ELSE lpad(area_id, 2, '0') END AS area_id, road_id, count(*) AS flow
  FROM passages
  WHERE road_id IS NOT NULL AND road_id <> '' AND area_id IS NOT NULL AND area_id <> ''
  GROUP BY 1, 2, 3
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY bucket, area_id ORDER BY flow DESC, road_id) AS INTEGER) AS rank FROM flow
), new AS (SELECT * FROM ranked WHERE rank <= 3), old AS (SELECT * FROM ({SCHEDULED_MINUTE_JOBS_SQL}) s),
added AS (SELECT bucket, count(*) AS n FROM (SELECT * FROM new EXCEPT ALL SELECT * FROM old) a GROUP BY 1),
removed AS (SELECT bucket, count(*) AS n FROM (SELECT * FROM old EXCEPT ALL SELECT * FROM new) r GROUP BY 1)
SELECT minute, compacted, passages, coalesce(added.n, 0) AS roads_added, coalesce(removed.n, 0) AS roads_removed
FROM minutes LEFT JOIN added ON added.bucket = minute LEFT JOIN removed ON removed.bucket = minute
WHERE compacted OR added.n > 0 OR removed.n > 0"""
