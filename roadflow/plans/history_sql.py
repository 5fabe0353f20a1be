"""Reference SQL (DuckDB dialect) stating what the stored-table jobs return.

Each constant is a complete query over the tables registered as views under
their names; the tests run it in DuckDB and compare its rows with the job's.
"""

# Event time of a passage by the clock-time rule: first 19 characters, hour 24
# rolls into the next day, impossible times null.
_EVENT_TS = """
CASE WHEN regexp_full_match(substr(action_time, 1, 19), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN
  CASE WHEN substr(action_time, 12, 2) = '24'
       THEN try_strptime(substr(action_time, 1, 11) || '00' || substr(action_time, 14, 6), '%Y-%m-%d %H:%M:%S') + INTERVAL 1 DAY
       ELSE try_strptime(substr(action_time, 1, 19), '%Y-%m-%d %H:%M:%S') END
END"""

_AREA2 = "CASE WHEN length(area_id) >= 2 THEN area_id ELSE lpad(area_id, 2, '0') END"

_FLOW_MINUTE = f"""
SELECT strptime(time, '%Y%m%d%H%M') AS bucket, {_AREA2} AS area_id, road_id, count(*) AS flow
FROM passage_history
WHERE road_id IS NOT NULL AND road_id <> '' AND area_id IS NOT NULL AND area_id <> ''
GROUP BY 1, 2, 3"""

ROAD_FLOW_MINUTE_SQL = _FLOW_MINUTE

ROAD_RANK_MINUTE_SQL = f"""
SELECT *, CAST(row_number() OVER (PARTITION BY bucket, area_id ORDER BY flow DESC, road_id) AS INTEGER) AS rank
FROM ({_FLOW_MINUTE}) f"""

TOP_ROADS_ALL_MINUTES_SQL = f"SELECT * FROM ({ROAD_RANK_MINUTE_SQL}) r WHERE rank <= 3"

TOP_ROADS_DAILY_SQL = f"""
WITH e AS (
  SELECT {_EVENT_TS} AS event_ts, {_AREA2} AS area_id, road_id FROM passage_history
  WHERE road_id IS NOT NULL AND road_id <> '' AND area_id IS NOT NULL AND area_id <> ''
), f AS (
  SELECT CAST(event_ts AS DATE) AS day, area_id, road_id, count(*) AS flow FROM e WHERE event_ts IS NOT NULL GROUP BY 1, 2, 3
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY day, area_id ORDER BY flow DESC, road_id) AS INTEGER) AS rank FROM f
)
SELECT * FROM r WHERE rank <= 3"""

TOP_ROADS_PREVIOUS_MINUTE_SQL = f"""
SELECT * FROM ({ROAD_RANK_MINUTE_SQL}) r
WHERE rank <= 3 AND bucket = TIMESTAMP '2024-03-05 08:30:00'"""

PREVIOUS_MINUTE_PASSAGES_SQL = "SELECT * FROM passage_history WHERE time = '202403051800'"

PASSAGES_BETWEEN_SQL = f"""
SELECT *, CAST(epoch(TIMESTAMP '2024-03-05 09:00:00') - epoch(event_ts) AS BIGINT) AS age_s
FROM (SELECT *, {_EVENT_TS} AS event_ts FROM passage_history) p
WHERE event_ts > TIMESTAMP '2024-03-05 07:30:00' AND event_ts < TIMESTAMP '2024-03-05 09:00:00'"""

PASSAGES_OF_DAY_SQL = "SELECT * FROM passage_history WHERE day = '2024-03-05'"

_AREA_EVENTS = f"""
SELECT {_EVENT_TS} AS event_ts, {_AREA2} AS area_id, speed FROM passage_history
WHERE area_id IS NOT NULL AND area_id <> ''"""

FLOW_BY_HOUR_SQL = f"""
SELECT strftime(event_ts, '%Y-%m-%d_%H') AS period, area_id, count(*) AS flow
FROM ({_AREA_EVENTS}) e WHERE event_ts IS NOT NULL GROUP BY 1, 2"""

FLOW_BY_FIVE_MINUTES_SQL = f"""
WITH e AS (
  SELECT date_trunc('minute', ev) - to_minutes(minute(ev) % 5) AS s, road_id
  FROM (SELECT {_EVENT_TS} AS ev, road_id FROM passage_history WHERE road_id IS NOT NULL AND road_id <> '') x
  WHERE ev IS NOT NULL
)
SELECT strftime(s, '%Y-%m-%d %H:%M') || '~' ||
       CASE WHEN strftime(s, '%H:%M') = '23:55' THEN strftime(s, '%Y-%m-%d') || ' 24:00'
            ELSE strftime(s + INTERVAL 5 MINUTE, '%Y-%m-%d %H:%M') END AS period,
       road_id, count(*) AS flow
FROM e GROUP BY s, road_id"""

FLOW_BY_DAY_SQL = f"""
SELECT strftime(ev, '%Y-%m-%d') AS period,
       CASE WHEN length(monitor_id) >= 4 THEN monitor_id ELSE lpad(monitor_id, 4, '0') END AS monitor_id,
       count(*) AS flow
FROM (SELECT {_EVENT_TS} AS ev, monitor_id FROM passage_history WHERE monitor_id IS NOT NULL AND monitor_id <> '') x
WHERE ev IS NOT NULL GROUP BY 1, 2"""

ROAD_SPEED_SQL = """
SELECT road_id, CAST(sum(speed) AS BIGINT) AS speed_sum, count(*) AS vehicle_count,
       CAST(floor(sum(speed) / count(*)) AS BIGINT) AS avg_speed
FROM passage_history WHERE speed IS NOT NULL AND road_id IS NOT NULL AND road_id <> ''
GROUP BY road_id"""

ROAD_WINDOWS_EVENT_TIME_SQL = f"""
WITH e AS (
  SELECT road_id, speed, CAST(floor(epoch({_EVENT_TS})) AS BIGINT) AS sec FROM passage_history
  WHERE speed IS NOT NULL AND road_id IS NOT NULL AND road_id <> ''
), w AS (
  SELECT road_id, speed, sec + i AS end_sec FROM e, range(1, 31) t(i) WHERE sec IS NOT NULL
)
SELECT road_id, make_timestamp(end_sec * 1000000) AS window_end, CAST(sum(speed) AS BIGINT) AS speed_sum,
       count(*) AS vehicle_count, CAST(floor(sum(speed) / count(*)) AS BIGINT) AS avg_speed
FROM w GROUP BY road_id, end_sec"""

SPEED_PROFILE_ROAD_SQL = """
SELECT road_id, avg(CAST(speed AS DOUBLE)) AS avg_speed, CAST(max(speed) AS DOUBLE) AS max_speed,
       CAST(min(speed) AS DOUBLE) AS min_speed
FROM passage_history WHERE road_id IS NOT NULL AND road_id <> '' GROUP BY road_id"""

SPEED_PROFILE_AREA_HOUR_SQL = f"""
SELECT strftime(event_ts, '%Y-%m-%d_%H') AS period, area_id, avg(CAST(speed AS DOUBLE)) AS avg_speed,
       CAST(max(speed) AS DOUBLE) AS max_speed, CAST(min(speed) AS DOUBLE) AS min_speed
FROM ({_AREA_EVENTS}) e WHERE event_ts IS NOT NULL GROUP BY 1, 2"""

WATCH_LIST_HITS_HISTORY_SQL = """
SELECT * FROM passage_history p
WHERE EXISTS (SELECT 1 FROM watch_list w WHERE w.car IS NOT NULL AND w.car = p.car)"""
