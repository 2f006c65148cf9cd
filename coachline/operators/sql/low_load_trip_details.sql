-- Low-load ended trips of 2025 (to midnight of 31 December) with route, operator and bus type.
WITH d AS (SELECT DISTINCT booking_id, ticket_id, status, refund_id, passenger_ic FROM booking_details),
act AS (
  SELECT tk.trip_id,
         count(*) FILTER (WHERE d.passenger_ic IS NOT NULL AND d.passenger_ic <> '') AS pc
  FROM d JOIN tickets tk ON tk.ticket_id = d.ticket_id
  WHERE d.refund_id IS NULL AND upper(d.status) IN ('BOOKED', 'TRANSFERRED')
  GROUP BY tk.trip_id
),
x AS (
  SELECT tr.*, act.pc, tr.available_seats + act.pc AS den
  FROM trips tr JOIN act ON act.trip_id = tr.trip_id
  WHERE upper(tr.trip_status) = 'END'
    AND tr.trip_date_time BETWEEN TIMESTAMP '2025-01-01 00:00:00' AND TIMESTAMP '2025-12-31 00:00:00'
)
SELECT x.trip_id, x.start_terminal || ' -> ' || x.end_terminal AS route, c.company_name, b.bus_type,
       CAST(x.pc AS DOUBLE) / CAST(x.den AS DOUBLE) AS load_factor
FROM x JOIN buses b ON b.bus_id = x.bus_id JOIN companies c ON c.company_id = b.company_id
WHERE x.den <> 0 AND ((x.den > 0 AND 5 * x.pc < 2 * x.den) OR (x.den < 0 AND 5 * x.pc > 2 * x.den))
