-- One audit row per change with its needed image, ids from 100000 in seq order.
WITH c AS (
  SELECT DISTINCT seq, changed_at, action, user_id, before, after FROM trip_changes
  WHERE (action = 'INSERT' AND after IS NOT NULL)
     OR (action = 'UPDATE' AND before IS NOT NULL AND after IS NOT NULL)
     OR (action = 'DELETE' AND before IS NOT NULL)
),
b AS (
  SELECT *, CASE WHEN action = 'INSERT' THEN after ELSE before END AS base,
         CASE WHEN action = 'UPDATE' THEN after END AS nw
  FROM c
)
SELECT seq, CAST(99999 + row_number() OVER (ORDER BY seq) AS BIGINT) AS trips_audit_id, base.trip_id AS trip_id,
       base.trip_date_time AS trip_date_time, nw.trip_date_time AS new_trip_date_time,
       base.start_terminal AS start_terminal, nw.start_terminal AS new_start_terminal,
       base.end_terminal AS end_terminal, nw.end_terminal AS new_end_terminal,
       base.distance AS distance, nw.distance AS new_distance,
       base.available_seats AS available_seats, nw.available_seats AS new_available_seats,
       base.trip_status AS trip_status, nw.trip_status AS new_trip_status,
       base.bus_id AS bus_id, nw.bus_id AS new_bus_id,
       user_id, changed_at AS trans_date, strftime(changed_at, '%H:%M:%S') AS trans_time, action AS trans_action
FROM b
