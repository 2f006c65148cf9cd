SELECT t.trip_id, t.seat_no, count(*) AS passenger_count, count(DISTINCT t.ticket_id) AS ticket_count
FROM (
    SELECT DISTINCT booking_id, ticket_id FROM booking_details
    WHERE refund_id IS NULL AND upper(status) IN ('BOOKED', 'TRANSFERRED')
) d JOIN tickets t ON t.ticket_id = d.ticket_id
GROUP BY t.trip_id, t.seat_no
HAVING count(*) >= 2
