-- Declared keys held by more than one row, repeats counted.
SELECT 'companies' AS table_name, CAST(company_id AS VARCHAR) AS row_key, count(*) AS row_count FROM companies WHERE company_id IS NOT NULL GROUP BY company_id HAVING count(*) > 1
UNION ALL
SELECT 'buses' AS table_name, CAST(bus_id AS VARCHAR) AS row_key, count(*) AS row_count FROM buses WHERE bus_id IS NOT NULL GROUP BY bus_id HAVING count(*) > 1
UNION ALL
SELECT 'trips' AS table_name, CAST(trip_id AS VARCHAR) AS row_key, count(*) AS row_count FROM trips WHERE trip_id IS NOT NULL GROUP BY trip_id HAVING count(*) > 1
UNION ALL
SELECT 'tickets' AS table_name, CAST(ticket_id AS VARCHAR) AS row_key, count(*) AS row_count FROM tickets WHERE ticket_id IS NOT NULL GROUP BY ticket_id HAVING count(*) > 1
UNION ALL
SELECT 'bookings' AS table_name, CAST(booking_id AS VARCHAR) AS row_key, count(*) AS row_count FROM bookings WHERE booking_id IS NOT NULL GROUP BY booking_id HAVING count(*) > 1
UNION ALL
SELECT 'booking_details' AS table_name, concat_ws('|', CAST(booking_id AS VARCHAR), CAST(ticket_id AS VARCHAR)) AS row_key, count(*) AS row_count FROM booking_details WHERE booking_id IS NOT NULL AND ticket_id IS NOT NULL GROUP BY booking_id, ticket_id HAVING count(*) > 1
UNION ALL
SELECT 'payments' AS table_name, CAST(payment_id AS VARCHAR) AS row_key, count(*) AS row_count FROM payments WHERE payment_id IS NOT NULL GROUP BY payment_id HAVING count(*) > 1
UNION ALL
SELECT 'extensions' AS table_name, CAST(extension_id AS VARCHAR) AS row_key, count(*) AS row_count FROM extensions WHERE extension_id IS NOT NULL GROUP BY extension_id HAVING count(*) > 1
UNION ALL
SELECT 'refunds' AS table_name, CAST(refund_id AS VARCHAR) AS row_key, count(*) AS row_count FROM refunds WHERE refund_id IS NOT NULL GROUP BY refund_id HAVING count(*) > 1
UNION ALL
SELECT 'driver_lists' AS table_name, concat_ws('|', CAST(trip_id AS VARCHAR), CAST(driver_id AS VARCHAR)) AS row_key, count(*) AS row_count FROM driver_lists WHERE trip_id IS NOT NULL AND driver_id IS NOT NULL GROUP BY trip_id, driver_id HAVING count(*) > 1
