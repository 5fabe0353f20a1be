"""Reference SQL (DuckDB dialect) stating what the monitoring reports return."""

from roadflow.plans.feed_sql import _CHECKED, CLEAN_PASSAGES_SQL, COMPACT_ALL_MINUTES_SQL, _pad
from roadflow.plans.history_sql import _EVENT_TS
from roadflow.plans.streams_sql import ROAD_STATE_STREAM_SQL

WATCH_LIST_ROUTE_SQL = f"""
WITH d AS (
  SELECT DISTINCT car, CAST(event_ts AS DATE) AS day, event_ts, camera_id, monitor_id, road_id, area_id
  FROM (SELECT *, {_EVENT_TS} AS event_ts FROM passage_history) p
  WHERE CAST(event_ts AS DATE) = DATE '2024-03-05'
    AND EXISTS (SELECT 1 FROM watch_list w WHERE w.car IS NOT NULL AND w.car = p.car)
)
SELECT car, day,
  CAST(row_number() OVER (PARTITION BY car, day ORDER BY event_ts NULLS FIRST, camera_id NULLS FIRST,
    monitor_id NULLS FIRST, road_id NULLS FIRST, area_id NULLS FIRST) AS INTEGER) AS seq,
  event_ts, camera_id, monitor_id, road_id, area_id
FROM d"""

CAMERA_SILENCE_SQL = """
WITH s AS (
  SELECT camera_id, minute, lead(minute) OVER (PARTITION BY camera_id ORDER BY minute) AS next_minute
  FROM speed_minutes WHERE camera_id IS NOT NULL AND minute IS NOT NULL
), e AS (
  SELECT max(minute) + INTERVAL 1 MINUTE AS store_end FROM speed_minutes WHERE camera_id IS NOT NULL
), g AS (
  SELECT camera_id, minute AS last_sample, minute + INTERVAL 1 MINUTE AS silent_from,
    coalesce(next_minute, store_end) AS silent_until,
    CAST((epoch_us(coalesce(next_minute, store_end)) - epoch_us(minute)) // 60000000 AS BIGINT) - 1 AS missing_minutes,
    next_minute IS NULL AS open_ended
  FROM s, e
)
SELECT * FROM g WHERE missing_minutes > 5"""


ROAD_CONGESTION_MINUTES_SQL = f"""
SELECT road_id, date_trunc('minute', window_end) AS minute, count(*) AS window_count,
  min(avg_speed) AS min_avg_speed, max(avg_speed) AS max_avg_speed
FROM ({ROAD_STATE_STREAM_SQL}) w GROUP BY ALL HAVING max(avg_speed) < 40"""

ROAD_FLOW_AGAINST_USUAL_SQL = f"""
WITH p AS (
  SELECT road_id, action_time FROM passage_history
  UNION ALL SELECT road_id, action_time FROM ({COMPACT_ALL_MINUTES_SQL}) c
), t AS (
  SELECT road_id, {_EVENT_TS} AS event_ts FROM p WHERE road_id <> ''
), d AS (
  SELECT road_id, hour(event_ts) AS h, date_diff('day', CAST(event_ts AS DATE), DATE '2024-03-07') AS ago FROM t
), f AS (
  SELECT r.road_id, g.h, count(d.ago) FILTER (d.ago = 0) AS flow, count(d.ago) FILTER (d.ago > 0) / 3.0 AS usual_flow
  FROM (SELECT DISTINCT road_id FROM d WHERE ago BETWEEN 0 AND 3) r CROSS JOIN range(24) g(h)
  LEFT JOIN d ON d.road_id = r.road_id AND d.h = g.h AND d.ago BETWEEN 0 AND 3 GROUP BY ALL
)
SELECT road_id, TIMESTAMP '2024-03-07 00:00:00' + to_hours(CAST(h AS INTEGER)) AS hour, flow,
  CAST(usual_flow AS DOUBLE) AS usual_flow, CAST(flow / nullif(usual_flow, 0) AS DOUBLE) AS ratio
FROM f"""


def _steps(place: str, width: int) -> str:
    return f"""
WITH s AS (
  SELECT DISTINCT car, CASE WHEN length({place}) < {width} THEN lpad({place}, {width}, '0') ELSE {place} END AS place,
    {_EVENT_TS} AS event_ts
  FROM passage_history WHERE car <> '' AND {place} <> ''
), b AS (
  SELECT *, lag(place) OVER w AS from_place, epoch(event_ts) - epoch(lag(event_ts) OVER w) AS seconds
  FROM s WHERE event_ts IS NOT NULL WINDOW w AS (PARTITION BY car ORDER BY event_ts, place)
)"""


AREA_TRIPS_SQL = f"""{_steps("area_id", 2)}, n AS (
  SELECT *, count(*) FILTER (seconds IS NULL OR seconds > 1800) OVER (PARTITION BY car ORDER BY event_ts, place) AS trip FROM b
), t AS (
  SELECT min(event_ts) AS started, max(event_ts) AS ended, first(place ORDER BY event_ts, place) AS origin_area,
    last(place ORDER BY event_ts, place) AS destination_area
  FROM n GROUP BY car, trip HAVING count(*) > 1
)
SELECT date_trunc('hour', started) AS hour, origin_area, destination_area, count(*) AS trips,
  avg(epoch(ended) - epoch(started)) AS mean_seconds
FROM t GROUP BY ALL"""

PLATES_IN_TWO_PLACES_SQL = f"""{_steps("area_id", 2)}
SELECT car, count(*) FILTER (place <> from_place AND seconds < 60) AS conflicts,
  min(event_ts) FILTER (place <> from_place AND seconds < 60) AS first_conflict, count(DISTINCT place) AS areas
FROM b GROUP BY car HAVING conflicts > 0"""

PROPOSE_CAMERA_LINKS_SQL = f"""{_steps("camera_id", 5)}, m AS (
  SELECT place AS target_id, from_place AS camera_id, count(*) AS moves, avg(seconds) AS mean_seconds
  FROM b WHERE place <> from_place AND seconds <= 1800 GROUP BY ALL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY target_id ORDER BY moves DESC, camera_id) AS pos FROM m
)
SELECT target_id, pos, camera_id, moves, mean_seconds FROM r WHERE pos <= 4
UNION ALL SELECT DISTINCT place, 0, place, NULL, NULL FROM b"""

WATCH_LIST_COMPANIONS_SQL = f"""{_steps("camera_id", 5)}, m AS (
  SELECT DISTINCT a.car AS watched_car, o.car AS companion, a.place, a.event_ts
  FROM b a JOIN b o ON a.place = o.place AND a.car <> o.car AND abs(epoch(a.event_ts) - epoch(o.event_ts)) <= 60
  WHERE a.car IN (SELECT car FROM watch_list WHERE car IS NOT NULL)
), c AS (
  SELECT watched_car, companion, count(DISTINCT place) AS cameras, count(*) AS meetings, max(event_ts) AS last_meeting
  FROM m GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY watched_car ORDER BY cameras DESC, meetings DESC, companion) AS rank
FROM c QUALIFY rank <= 10"""

WATERMARK_LOSSES_SQL = f"""
WITH c AS (
  SELECT arrival_ts, event_ts, max(event_ts) OVER (
    ORDER BY arrival_ts RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS clock
  FROM ({CLEAN_PASSAGES_SQL}) p
)
SELECT date_trunc('hour', arrival_ts) AS hour, delay_minutes, count(*) AS passages,
  count(*) FILTER (event_ts < clock - to_minutes(delay_minutes)) AS lost
FROM c, (VALUES (0), (1), (10), (60), (180)) d(delay_minutes) GROUP BY ALL"""

CAMERA_FAULTS_SQL = f"""
WITH r AS (
  SELECT {_pad("camera_id", 5)} AS camera_id, feed_partition, feed_offset, any_value(reject_reason) AS reject_reason,
    any_value(CASE WHEN reject_reason IS NULL THEN epoch_us(arrival_ts) - epoch_us(event_ts) END) AS delay,
    count(*) AS deliveries, max(arrival_ts) AS last_arrival
  FROM ({_CHECKED}) c WHERE camera_id <> '' GROUP BY 1, 2, 3
), reasons AS (
  SELECT camera_id, reject_reason, row_number() OVER (PARTITION BY camera_id ORDER BY count(*) DESC, reject_reason) AS pos
  FROM r WHERE reject_reason IS NOT NULL GROUP BY 1, 2
)
SELECT r.camera_id, count(*) AS records, CAST(sum(deliveries - 1) AS BIGINT) AS redelivered, count(r.reject_reason) AS rejected,
  any_value(m.reject_reason) AS main_reason, median(delay) / 1e6 AS median_delay_s, max(last_arrival) AS last_arrival
FROM r LEFT JOIN reasons m ON m.camera_id = r.camera_id AND m.pos = 1 GROUP BY r.camera_id"""
