WITH details AS (SELECT DISTINCT booking_id, ticket_id FROM booking_details),
fares AS (
    SELECT b.payment_id, sum(t.price) AS fares
    FROM details d JOIN bookings b ON b.booking_id = d.booking_id JOIN tickets t ON t.ticket_id = d.ticket_id
    GROUP BY b.payment_id
),
named AS (SELECT payment_id, count(*) AS n FROM bookings GROUP BY payment_id)
SELECT p.payment_id, p.payment_amount, coalesce(n.n, 0) AS booking_count,
       coalesce(f.fares, 0) AS fares, p.payment_amount - coalesce(f.fares, 0) AS difference
FROM payments p LEFT JOIN named n ON n.payment_id = p.payment_id LEFT JOIN fares f ON f.payment_id = p.payment_id
