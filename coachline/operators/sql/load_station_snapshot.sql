-- Rows read per table, repeats included.
SELECT 'companies' AS table_name, count(*) AS row_count FROM companies
UNION ALL
SELECT 'buses' AS table_name, count(*) AS row_count FROM buses
UNION ALL
SELECT 'trips' AS table_name, count(*) AS row_count FROM trips
UNION ALL
SELECT 'tickets' AS table_name, count(*) AS row_count FROM tickets
UNION ALL
SELECT 'bookings' AS table_name, count(*) AS row_count FROM bookings
UNION ALL
SELECT 'booking_details' AS table_name, count(*) AS row_count FROM booking_details
UNION ALL
SELECT 'payments' AS table_name, count(*) AS row_count FROM payments
UNION ALL
SELECT 'extensions' AS table_name, count(*) AS row_count FROM extensions
UNION ALL
SELECT 'refunds' AS table_name, count(*) AS row_count FROM refunds
UNION ALL
SELECT 'driver_lists' AS table_name, count(*) AS row_count FROM driver_lists
UNION ALL
SELECT 'trip_requests' AS table_name, count(*) AS row_count FROM trip_requests
UNION ALL
SELECT 'trip_changes' AS table_name, count(*) AS row_count FROM trip_changes
