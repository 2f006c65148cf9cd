-- Trip deletes refused because tickets or driver lists still refer to the trip.
WITH del AS (
  SELECT DISTINCT seq, before.trip_id AS trip_id FROM trip_changes
  WHERE action = 'DELETE' AND before IS NOT NULL
),
tk AS (SELECT trip_id, count(*) AS n FROM tickets GROUP BY trip_id),
dl AS (SELECT trip_id, count(*) AS n FROM (SELECT DISTINCT * FROM driver_lists) GROUP BY trip_id)
SELECT del.seq, del.trip_id, coalesce(tk.n, 0) AS ticket_refs, coalesce(dl.n, 0) AS driver_refs
FROM del LEFT JOIN tk ON tk.trip_id = del.trip_id LEFT JOIN dl ON dl.trip_id = del.trip_id
WHERE coalesce(tk.n, 0) > 0 OR coalesce(dl.n, 0) > 0
