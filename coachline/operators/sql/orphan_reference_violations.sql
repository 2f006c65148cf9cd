-- Non-null references without a parent row under the declared foreign keys.
SELECT DISTINCT 'buses' AS table_name, 'company_id' AS column_name, CAST(bus_id AS VARCHAR) AS row_key, company_id AS missing_id FROM buses x WHERE company_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM companies y WHERE y.company_id = x.company_id)
UNION ALL
SELECT DISTINCT 'trips' AS table_name, 'bus_id' AS column_name, CAST(trip_id AS VARCHAR) AS row_key, bus_id AS missing_id FROM trips x WHERE bus_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM buses y WHERE y.bus_id = x.bus_id)
UNION ALL
SELECT DISTINCT 'tickets' AS table_name, 'trip_id' AS column_name, CAST(ticket_id AS VARCHAR) AS row_key, trip_id AS missing_id FROM tickets x WHERE trip_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM trips y WHERE y.trip_id = x.trip_id)
UNION ALL
SELECT DISTINCT 'bookings' AS table_name, 'payment_id' AS column_name, CAST(booking_id AS VARCHAR) AS row_key, payment_id AS missing_id FROM bookings x WHERE payment_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM payments y WHERE y.payment_id = x.payment_id)
UNION ALL
SELECT DISTINCT 'booking_details' AS table_name, 'booking_id' AS column_name, concat_ws('|', CAST(booking_id AS VARCHAR), CAST(ticket_id AS VARCHAR)) AS row_key, booking_id AS missing_id FROM booking_details x WHERE booking_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM bookings y WHERE y.booking_id = x.booking_id)
UNION ALL
SELECT DISTINCT 'booking_details' AS table_name, 'ticket_id' AS column_name, concat_ws('|', CAST(booking_id AS VARCHAR), CAST(ticket_id AS VARCHAR)) AS row_key, ticket_id AS missing_id FROM booking_details x WHERE ticket_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM tickets y WHERE y.ticket_id = x.ticket_id)
UNION ALL
SELECT DISTINCT 'booking_details' AS table_name, 'extension_id' AS column_name, concat_ws('|', CAST(booking_id AS VARCHAR), CAST(ticket_id AS VARCHAR)) AS row_key, extension_id AS missing_id FROM booking_details x WHERE extension_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM extensions y WHERE y.extension_id = x.extension_id)
UNION ALL
SELECT DISTINCT 'booking_details' AS table_name, 'refund_id' AS column_name, concat_ws('|', CAST(booking_id AS VARCHAR), CAST(ticket_id AS VARCHAR)) AS row_key, refund_id AS missing_id FROM booking_details x WHERE refund_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM refunds y WHERE y.refund_id = x.refund_id)
UNION ALL
SELECT DISTINCT 'driver_lists' AS table_name, 'trip_id' AS column_name, concat_ws('|', CAST(trip_id AS VARCHAR), CAST(driver_id AS VARCHAR)) AS row_key, trip_id AS missing_id FROM driver_lists x WHERE trip_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM trips y WHERE y.trip_id = x.trip_id)
