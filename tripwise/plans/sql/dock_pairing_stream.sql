WITH ev AS (
  SELECT DISTINCT event_id, board_id, station_id, kind, ts, user_id FROM dock_events
), lagged AS (
  SELECT *, lag(kind) OVER w AS prev_kind, lag(ts) OVER w AS prev_ts,
         lag(station_id) OVER w AS prev_station, lag(user_id) OVER w AS prev_user
  FROM ev WINDOW w AS (PARTITION BY board_id ORDER BY ts, event_id, kind, station_id, user_id NULLS FIRST)
)
SELECT event_id AS return_event_id, board_id, prev_user AS user_id, prev_ts AS start_time,
       prev_station AS start_station_id, ts AS stop_time, station_id AS end_station_id
FROM lagged WHERE kind = 'return' AND prev_kind = 'pickup'
