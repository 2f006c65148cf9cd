-- Active passengers of every trip, 0 when none.
WITH d AS (SELECT DISTINCT booking_id, ticket_id, status, refund_id FROM booking_details),
act AS (
  SELECT tk.trip_id, count(*) AS n
  FROM d JOIN tickets tk ON tk.ticket_id = d.ticket_id
  WHERE d.refund_id IS NULL AND upper(d.status) IN ('BOOKED', 'TRANSFERRED')
  GROUP BY tk.trip_id
)
SELECT tr.trip_id, CAST(coalesce(act.n, 0) AS BIGINT) AS passenger_count
FROM trips tr LEFT JOIN act ON act.trip_id = tr.trip_id
