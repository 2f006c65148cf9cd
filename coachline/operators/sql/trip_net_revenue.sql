-- Fares plus extension fees minus refunds over every booking detail of each trip.
WITH d AS (SELECT DISTINCT booking_id, ticket_id, extension_id, refund_id FROM booking_details)
SELECT tk.trip_id,
       CAST(sum(tk.price + coalesce(e.extension_fees, 0) - coalesce(r.refund_amount, 0)) AS DECIMAL(38,2)) AS net_revenue
FROM d
JOIN tickets tk ON tk.ticket_id = d.ticket_id
LEFT JOIN extensions e ON e.extension_id = d.extension_id
LEFT JOIN refunds r ON r.refund_id = d.refund_id
WHERE d.booking_id IN (SELECT booking_id FROM bookings)
GROUP BY tk.trip_id
