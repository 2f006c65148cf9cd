SELECT l.booking_id, l.ticket_id, l.passenger_name, l.passenger_ic, 'Booked' AS status,
       CAST(NULL AS BIGINT) AS extension_id, CAST(NULL AS BIGINT) AS refund_id,
       CASE WHEN EXISTS (SELECT 1 FROM booking_details d WHERE d.booking_id = l.booking_id AND d.ticket_id = l.ticket_id) THEN 'LOADED_BEFORE'
            WHEN coalesce(l.passenger_name, '') = '' OR coalesce(l.passenger_ic, '') = '' THEN 'MISSING_VALUE'
            WHEN NOT EXISTS (SELECT 1 FROM bookings b WHERE b.booking_id = l.booking_id) THEN 'UNKNOWN_BOOKING'
            WHEN NOT EXISTS (SELECT 1 FROM tickets t WHERE t.ticket_id = l.ticket_id) THEN 'UNKNOWN_TICKET'
            ELSE 'LOADED' END AS outcome
FROM (SELECT DISTINCT * FROM detail_landing) l
