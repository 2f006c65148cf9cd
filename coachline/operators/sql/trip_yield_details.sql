-- Passenger yield of ended trips of 2025 (to midnight of 31 December), with route and operator.
WITH d AS (SELECT DISTINCT booking_id, ticket_id, status, refund_id, passenger_ic FROM booking_details),
act AS (
  SELECT tk.trip_id, sum(tk.price) AS revenue,
         count(*) FILTER (WHERE d.passenger_ic IS NOT NULL AND d.passenger_ic <> '') AS pc
  FROM d JOIN tickets tk ON tk.ticket_id = d.ticket_id
  WHERE d.refund_id IS NULL AND upper(d.status) IN ('BOOKED', 'TRANSFERRED')
  GROUP BY tk.trip_id
),
x AS (
  SELECT tr.*, CAST(act.revenue AS DECIMAL(38,2)) AS revenue, CAST(act.pc * tr.distance AS DECIMAL(38,2)) AS rpk
  FROM trips tr JOIN act ON act.trip_id = tr.trip_id
  WHERE upper(tr.trip_status) = 'END'
    AND tr.trip_date_time BETWEEN TIMESTAMP '2025-01-01 00:00:00' AND TIMESTAMP '2025-12-31 00:00:00'
)
SELECT x.trip_id, x.start_terminal || ' -> ' || x.end_terminal AS route, c.company_name,
       CASE WHEN x.rpk <> 0 THEN CAST(x.revenue AS DOUBLE) / CAST(x.rpk AS DOUBLE) END AS revenue_per_rpk
FROM x JOIN buses b ON b.bus_id = x.bus_id JOIN companies c ON c.company_id = b.company_id
