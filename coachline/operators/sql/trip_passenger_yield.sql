-- Revenue per passenger-km of every ended trip with an active booking.
WITH d AS (SELECT DISTINCT booking_id, ticket_id, status, refund_id, passenger_ic FROM booking_details),
act AS (
  SELECT tk.trip_id, sum(tk.price) AS revenue,
         count(*) FILTER (WHERE d.passenger_ic IS NOT NULL AND d.passenger_ic <> '') AS pc
  FROM d JOIN tickets tk ON tk.ticket_id = d.ticket_id
  WHERE d.refund_id IS NULL AND upper(d.status) IN ('BOOKED', 'TRANSFERRED')
  GROUP BY tk.trip_id
),
x AS (
  SELECT tr.trip_date_time, tr.trip_id, CAST(act.revenue AS DECIMAL(38,2)) AS revenue,
         CAST(act.pc AS BIGINT) AS passenger_count, CAST(act.pc * tr.distance AS DECIMAL(38,2)) AS rpk
  FROM trips tr JOIN act ON act.trip_id = tr.trip_id
  WHERE upper(tr.trip_status) = 'END'
)
SELECT *, CASE WHEN rpk <> 0 THEN CAST(revenue AS DOUBLE) / CAST(rpk AS DOUBLE) END AS revenue_per_rpk
FROM x
ORDER BY revenue_per_rpk DESC NULLS LAST, trip_id
