WITH changes AS (
  SELECT DISTINCT ON (seq) * FROM trip_changes
  WHERE seq IS NOT NULL AND (
    (action = 'INSERT' AND before IS NULL AND after IS NOT NULL) OR (action = 'DELETE' AND before IS NOT NULL AND after IS NULL)
    OR (action = 'UPDATE' AND before IS NOT NULL AND after IS NOT NULL))
),
named AS (
  SELECT * FROM changes WHERE (before IS NULL OR before.trip_id IS NOT NULL) AND (after IS NULL OR after.trip_id IS NOT NULL)
),
events AS (
  SELECT after.trip_id AS id, seq, changed_at, after AS trip FROM named WHERE after IS NOT NULL
  UNION ALL
  SELECT before.trip_id, seq, changed_at, NULL FROM named WHERE before IS NOT NULL AND before.trip_id IS DISTINCT FROM after.trip_id
  UNION ALL
  SELECT trip_id, NULL, NULL, trips FROM trips
),
timed AS (
  SELECT a.*, (SELECT max(b.changed_at) FROM events b WHERE b.id = a.id AND b.seq <= a.seq) AS at FROM events a
),
versions AS (
  SELECT e.id AS trip_id,
         CAST((SELECT count(*) FROM timed x WHERE x.id = e.id AND x.trip IS NOT NULL AND (x.seq IS NULL OR x.seq <= e.seq)) AS INTEGER) AS version,
         e.seq, e.at AS valid_from,
         (SELECT min(x.at) FROM timed x WHERE x.id = e.id AND x.seq > coalesce(e.seq, -9223372036854775807)) AS valid_to,
         e.trip.trip_date_time, e.trip.start_terminal, e.trip.end_terminal, e.trip.distance, e.trip.available_seats,
         e.trip.trip_status, e.trip.bus_id
  FROM timed e WHERE e.trip IS NOT NULL
),
passengers AS (
  SELECT DISTINCT d.booking_id, d.ticket_id, k.trip_id, d.passenger_name, b.booking_date_time
  FROM booking_details d JOIN tickets k USING (ticket_id) JOIN bookings b USING (booking_id)
  WHERE d.refund_id IS NULL AND upper(d.status) IN ('BOOKED', 'TRANSFERRED')
)
SELECT p.booking_id, p.ticket_id, p.trip_id, p.passenger_name, o.trip_date_time AS old_date_time, n.trip_date_time AS new_date_time
FROM passengers p
JOIN versions o ON o.trip_id = p.trip_id AND o.version = (
  SELECT max(version) FROM versions v WHERE v.trip_id = p.trip_id AND (v.valid_from IS NULL OR v.valid_from <= p.booking_date_time))
JOIN versions n ON n.trip_id = p.trip_id AND n.version = (SELECT max(version) FROM versions v WHERE v.trip_id = p.trip_id)
WHERE o.trip_date_time IS DISTINCT FROM n.trip_date_time
