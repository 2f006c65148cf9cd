WITH sold AS (
  SELECT t.start_terminal, t.end_terminal,
         CAST(floor((epoch_us(t.trip_date_time) - epoch_us(b.booking_date_time)) / 86400000000.0) AS INTEGER) AS days_before
  FROM (SELECT DISTINCT booking_id, ticket_id FROM booking_details
        WHERE refund_id IS NULL AND upper(status) IN ('BOOKED', 'TRANSFERRED')) d
  JOIN tickets USING (ticket_id)
  JOIN trips t USING (trip_id)
  JOIN bookings b USING (booking_id)
  WHERE upper(t.trip_status) = 'END'
)
SELECT start_terminal, end_terminal, days_before,
       (SELECT count(*) FROM sold x WHERE x.start_terminal = s.start_terminal AND x.end_terminal = s.end_terminal
          AND x.days_before = s.days_before) AS sold,
       (SELECT count(*) FROM sold x WHERE x.start_terminal = s.start_terminal AND x.end_terminal = s.end_terminal
          AND x.days_before >= s.days_before) AS sold_so_far,
       (SELECT count(*) FROM sold x WHERE x.start_terminal = s.start_terminal AND x.end_terminal = s.end_terminal
          AND x.days_before >= s.days_before)
       / (SELECT CAST(count(*) AS DOUBLE) FROM sold x WHERE x.start_terminal = s.start_terminal AND x.end_terminal = s.end_terminal) AS sold_share
FROM (SELECT DISTINCT * FROM sold) s
