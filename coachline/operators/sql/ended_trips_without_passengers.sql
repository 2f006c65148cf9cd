-- Ended trips none of whose tickets has an active booking detail.
SELECT tr.trip_id, tr.trip_date_time, tr.available_seats, tr.trip_status
FROM trips tr
WHERE upper(tr.trip_status) = 'END'
  AND NOT EXISTS (
    SELECT 1 FROM booking_details d JOIN tickets tk ON tk.ticket_id = d.ticket_id
    WHERE tk.trip_id = tr.trip_id AND d.refund_id IS NULL AND upper(d.status) IN ('BOOKED', 'TRANSFERRED'))
