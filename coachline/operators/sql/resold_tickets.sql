SELECT t.ticket_id, t.trip_id, t.seat_no, d.sales, d.active_sales,
       CAST(t.price * d.active_sales AS DECIMAL(18, 2)) AS active_fares
FROM (
    SELECT ticket_id, count(*) AS sales,
           count(*) FILTER (WHERE refund_id IS NULL AND upper(status) IN ('BOOKED', 'TRANSFERRED')) AS active_sales
    FROM (SELECT DISTINCT booking_id, ticket_id, status, refund_id FROM booking_details)
    GROUP BY ticket_id
    HAVING count(*) > 1
) d JOIN tickets t ON t.ticket_id = d.ticket_id
