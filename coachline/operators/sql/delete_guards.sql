WITH details AS (SELECT DISTINCT booking_id, ticket_id, extension_id, refund_id FROM booking_details),
refs AS (
    SELECT 'companies' AS table_name, company_id AS row_id FROM buses
    UNION ALL SELECT 'buses', bus_id FROM trips
    UNION ALL SELECT 'payments', payment_id FROM bookings
    UNION ALL SELECT 'tickets', ticket_id FROM details
    UNION ALL SELECT 'bookings', booking_id FROM details
    UNION ALL SELECT 'extensions', extension_id FROM details
    UNION ALL SELECT 'refunds', refund_id FROM details
),
parents AS (
    SELECT 'companies' AS table_name, company_id AS row_id FROM companies
    UNION ALL SELECT 'buses', bus_id FROM buses
    UNION ALL SELECT 'payments', payment_id FROM payments
    UNION ALL SELECT 'tickets', ticket_id FROM tickets
    UNION ALL SELECT 'bookings', booking_id FROM bookings
    UNION ALL SELECT 'extensions', extension_id FROM extensions
    UNION ALL SELECT 'refunds', refund_id FROM refunds
)
SELECT p.table_name, p.row_id, count(r.row_id) AS reference_count
FROM parents p LEFT JOIN refs r ON r.table_name = p.table_name AND r.row_id = p.row_id
GROUP BY p.table_name, p.row_id
