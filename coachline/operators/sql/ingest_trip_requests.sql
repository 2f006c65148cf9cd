-- One row per distinct request seq, values unchanged.
SELECT DISTINCT seq, requested_at, kind, trip_id, price, quantity, new_status, user_id
FROM trip_requests WHERE seq IS NOT NULL
