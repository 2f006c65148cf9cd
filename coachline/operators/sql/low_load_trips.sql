-- Ended trips with an active booking whose load factor is strictly below 0.4.
WITH d AS (SELECT DISTINCT booking_id, ticket_id, status, refund_id, passenger_ic FROM booking_details),
act AS (
  SELECT tk.trip_id,
         count(*) FILTER (WHERE d.passenger_ic IS NOT NULL AND d.passenger_ic <> '') AS pc
  FROM d JOIN tickets tk ON tk.ticket_id = d.ticket_id
  WHERE d.refund_id IS NULL AND upper(d.status) IN ('BOOKED', 'TRANSFERRED')
  GROUP BY tk.trip_id
),
x AS (
  SELECT tr.trip_date_time, tr.trip_id, tr.available_seats AS empty_slots, act.pc AS passenger_count,
         tr.available_seats + act.pc AS den
  FROM trips tr JOIN act ON act.trip_id = tr.trip_id
  WHERE upper(tr.trip_status) = 'END'
)
SELECT trip_date_time, trip_id, empty_slots, CAST(passenger_count AS BIGINT) AS passenger_count,
       CAST(passenger_count AS DOUBLE) / CAST(den AS DOUBLE) AS load_factor
FROM x
WHERE den <> 0 AND ((den > 0 AND 5 * passenger_count < 2 * den) OR (den < 0 AND 5 * passenger_count > 2 * den))
ORDER BY passenger_count DESC, empty_slots ASC, trip_id
