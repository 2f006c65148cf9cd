-- Rows missing a required value (null, or empty text) per table, column and key.
SELECT 'companies' AS table_name, 'company_id' AS column_name, CAST(company_id AS VARCHAR) AS row_key, count(*) AS row_count FROM companies WHERE company_id IS NULL GROUP BY 3
UNION ALL
SELECT 'companies' AS table_name, 'company_name' AS column_name, CAST(company_id AS VARCHAR) AS row_key, count(*) AS row_count FROM companies WHERE company_name IS NULL OR company_name = '' GROUP BY 3
UNION ALL
SELECT 'companies' AS table_name, 'contact_no' AS column_name, CAST(company_id AS VARCHAR) AS row_key, count(*) AS row_count FROM companies WHERE contact_no IS NULL OR contact_no = '' GROUP BY 3
UNION ALL
SELECT 'companies' AS table_name, 'company_address' AS column_name, CAST(company_id AS VARCHAR) AS row_key, count(*) AS row_count FROM companies WHERE company_address IS NULL OR company_address = '' GROUP BY 3
UNION ALL
SELECT 'companies' AS table_name, 'company_revenue' AS column_name, CAST(company_id AS VARCHAR) AS row_key, count(*) AS row_count FROM companies WHERE company_revenue IS NULL GROUP BY 3
UNION ALL
SELECT 'buses' AS table_name, 'bus_id' AS column_name, CAST(bus_id AS VARCHAR) AS row_key, count(*) AS row_count FROM buses WHERE bus_id IS NULL GROUP BY 3
UNION ALL
SELECT 'buses' AS table_name, 'bus_capacity' AS column_name, CAST(bus_id AS VARCHAR) AS row_key, count(*) AS row_count FROM buses WHERE bus_capacity IS NULL GROUP BY 3
UNION ALL
SELECT 'buses' AS table_name, 'bus_plate' AS column_name, CAST(bus_id AS VARCHAR) AS row_key, count(*) AS row_count FROM buses WHERE bus_plate IS NULL OR bus_plate = '' GROUP BY 3
UNION ALL
SELECT 'buses' AS table_name, 'bus_type' AS column_name, CAST(bus_id AS VARCHAR) AS row_key, count(*) AS row_count FROM buses WHERE bus_type IS NULL OR bus_type = '' GROUP BY 3
UNION ALL
SELECT 'buses' AS table_name, 'bus_cc' AS column_name, CAST(bus_id AS VARCHAR) AS row_key, count(*) AS row_count FROM buses WHERE bus_cc IS NULL GROUP BY 3
UNION ALL
SELECT 'buses' AS table_name, 'travelled_distance' AS column_name, CAST(bus_id AS VARCHAR) AS row_key, count(*) AS row_count FROM buses WHERE travelled_distance IS NULL GROUP BY 3
UNION ALL
SELECT 'buses' AS table_name, 'joined_date' AS column_name, CAST(bus_id AS VARCHAR) AS row_key, count(*) AS row_count FROM buses WHERE joined_date IS NULL GROUP BY 3
UNION ALL
SELECT 'buses' AS table_name, 'company_id' AS column_name, CAST(bus_id AS VARCHAR) AS row_key, count(*) AS row_count FROM buses WHERE company_id IS NULL GROUP BY 3
UNION ALL
SELECT 'trips' AS table_name, 'trip_id' AS column_name, CAST(trip_id AS VARCHAR) AS row_key, count(*) AS row_count FROM trips WHERE trip_id IS NULL GROUP BY 3
UNION ALL
SELECT 'trips' AS table_name, 'trip_date_time' AS column_name, CAST(trip_id AS VARCHAR) AS row_key, count(*) AS row_count FROM trips WHERE trip_date_time IS NULL GROUP BY 3
UNION ALL
SELECT 'trips' AS table_name, 'start_terminal' AS column_name, CAST(trip_id AS VARCHAR) AS row_key, count(*) AS row_count FROM trips WHERE start_terminal IS NULL OR start_terminal = '' GROUP BY 3
UNION ALL
SELECT 'trips' AS table_name, 'end_terminal' AS column_name, CAST(trip_id AS VARCHAR) AS row_key, count(*) AS row_count FROM trips WHERE end_terminal IS NULL OR end_terminal = '' GROUP BY 3
UNION ALL
SELECT 'trips' AS table_name, 'distance' AS column_name, CAST(trip_id AS VARCHAR) AS row_key, count(*) AS row_count FROM trips WHERE distance IS NULL GROUP BY 3
UNION ALL
SELECT 'trips' AS table_name, 'available_seats' AS column_name, CAST(trip_id AS VARCHAR) AS row_key, count(*) AS row_count FROM trips WHERE available_seats IS NULL GROUP BY 3
UNION ALL
SELECT 'trips' AS table_name, 'trip_status' AS column_name, CAST(trip_id AS VARCHAR) AS row_key, count(*) AS row_count FROM trips WHERE trip_status IS NULL OR trip_status = '' GROUP BY 3
UNION ALL
SELECT 'trips' AS table_name, 'bus_id' AS column_name, CAST(trip_id AS VARCHAR) AS row_key, count(*) AS row_count FROM trips WHERE bus_id IS NULL GROUP BY 3
UNION ALL
SELECT 'tickets' AS table_name, 'ticket_id' AS column_name, CAST(ticket_id AS VARCHAR) AS row_key, count(*) AS row_count FROM tickets WHERE ticket_id IS NULL GROUP BY 3
UNION ALL
SELECT 'tickets' AS table_name, 'seat_no' AS column_name, CAST(ticket_id AS VARCHAR) AS row_key, count(*) AS row_count FROM tickets WHERE seat_no IS NULL OR seat_no = '' GROUP BY 3
UNION ALL
SELECT 'tickets' AS table_name, 'price' AS column_name, CAST(ticket_id AS VARCHAR) AS row_key, count(*) AS row_count FROM tickets WHERE price IS NULL GROUP BY 3
UNION ALL
SELECT 'tickets' AS table_name, 'trip_id' AS column_name, CAST(ticket_id AS VARCHAR) AS row_key, count(*) AS row_count FROM tickets WHERE trip_id IS NULL GROUP BY 3
UNION ALL
SELECT 'bookings' AS table_name, 'booking_id' AS column_name, CAST(booking_id AS VARCHAR) AS row_key, count(*) AS row_count FROM bookings WHERE booking_id IS NULL GROUP BY 3
UNION ALL
SELECT 'bookings' AS table_name, 'booking_date_time' AS column_name, CAST(booking_id AS VARCHAR) AS row_key, count(*) AS row_count FROM bookings WHERE booking_date_time IS NULL GROUP BY 3
UNION ALL
SELECT 'bookings' AS table_name, 'member_id' AS column_name, CAST(booking_id AS VARCHAR) AS row_key, count(*) AS row_count FROM bookings WHERE member_id IS NULL GROUP BY 3
UNION ALL
SELECT 'bookings' AS table_name, 'payment_id' AS column_name, CAST(booking_id AS VARCHAR) AS row_key, count(*) AS row_count FROM bookings WHERE payment_id IS NULL GROUP BY 3
UNION ALL
SELECT 'booking_details' AS table_name, 'booking_id' AS column_name, concat_ws('|', CAST(booking_id AS VARCHAR), CAST(ticket_id AS VARCHAR)) AS row_key, count(*) AS row_count FROM booking_details WHERE booking_id IS NULL GROUP BY 3
UNION ALL
SELECT 'booking_details' AS table_name, 'ticket_id' AS column_name, concat_ws('|', CAST(booking_id AS VARCHAR), CAST(ticket_id AS VARCHAR)) AS row_key, count(*) AS row_count FROM booking_details WHERE ticket_id IS NULL GROUP BY 3
UNION ALL
SELECT 'booking_details' AS table_name, 'passenger_name' AS column_name, concat_ws('|', CAST(booking_id AS VARCHAR), CAST(ticket_id AS VARCHAR)) AS row_key, count(*) AS row_count FROM booking_details WHERE passenger_name IS NULL OR passenger_name = '' GROUP BY 3
UNION ALL
SELECT 'booking_details' AS table_name, 'passenger_ic' AS column_name, concat_ws('|', CAST(booking_id AS VARCHAR), CAST(ticket_id AS VARCHAR)) AS row_key, count(*) AS row_count FROM booking_details WHERE passenger_ic IS NULL OR passenger_ic = '' GROUP BY 3
UNION ALL
SELECT 'booking_details' AS table_name, 'status' AS column_name, concat_ws('|', CAST(booking_id AS VARCHAR), CAST(ticket_id AS VARCHAR)) AS row_key, count(*) AS row_count FROM booking_details WHERE status IS NULL OR status = '' GROUP BY 3
UNION ALL
SELECT 'payments' AS table_name, 'payment_id' AS column_name, CAST(payment_id AS VARCHAR) AS row_key, count(*) AS row_count FROM payments WHERE payment_id IS NULL GROUP BY 3
UNION ALL
SELECT 'payments' AS table_name, 'payment_date_time' AS column_name, CAST(payment_id AS VARCHAR) AS row_key, count(*) AS row_count FROM payments WHERE payment_date_time IS NULL GROUP BY 3
UNION ALL
SELECT 'payments' AS table_name, 'payment_amount' AS column_name, CAST(payment_id AS VARCHAR) AS row_key, count(*) AS row_count FROM payments WHERE payment_amount IS NULL GROUP BY 3
UNION ALL
SELECT 'payments' AS table_name, 'payment_method' AS column_name, CAST(payment_id AS VARCHAR) AS row_key, count(*) AS row_count FROM payments WHERE payment_method IS NULL OR payment_method = '' GROUP BY 3
UNION ALL
SELECT 'extensions' AS table_name, 'extension_id' AS column_name, CAST(extension_id AS VARCHAR) AS row_key, count(*) AS row_count FROM extensions WHERE extension_id IS NULL GROUP BY 3
UNION ALL
SELECT 'extensions' AS table_name, 'extend_from' AS column_name, CAST(extension_id AS VARCHAR) AS row_key, count(*) AS row_count FROM extensions WHERE extend_from IS NULL GROUP BY 3
UNION ALL
SELECT 'extensions' AS table_name, 'extend_to' AS column_name, CAST(extension_id AS VARCHAR) AS row_key, count(*) AS row_count FROM extensions WHERE extend_to IS NULL GROUP BY 3
UNION ALL
SELECT 'extensions' AS table_name, 'apply_date' AS column_name, CAST(extension_id AS VARCHAR) AS row_key, count(*) AS row_count FROM extensions WHERE apply_date IS NULL GROUP BY 3
UNION ALL
SELECT 'extensions' AS table_name, 'extension_fees' AS column_name, CAST(extension_id AS VARCHAR) AS row_key, count(*) AS row_count FROM extensions WHERE extension_fees IS NULL GROUP BY 3
UNION ALL
SELECT 'refunds' AS table_name, 'refund_id' AS column_name, CAST(refund_id AS VARCHAR) AS row_key, count(*) AS row_count FROM refunds WHERE refund_id IS NULL GROUP BY 3
UNION ALL
SELECT 'refunds' AS table_name, 'refund_date_time' AS column_name, CAST(refund_id AS VARCHAR) AS row_key, count(*) AS row_count FROM refunds WHERE refund_date_time IS NULL GROUP BY 3
UNION ALL
SELECT 'refunds' AS table_name, 'refund_amount' AS column_name, CAST(refund_id AS VARCHAR) AS row_key, count(*) AS row_count FROM refunds WHERE refund_amount IS NULL GROUP BY 3
UNION ALL
SELECT 'refunds' AS table_name, 'refund_method' AS column_name, CAST(refund_id AS VARCHAR) AS row_key, count(*) AS row_count FROM refunds WHERE refund_method IS NULL OR refund_method = '' GROUP BY 3
UNION ALL
SELECT 'driver_lists' AS table_name, 'trip_id' AS column_name, concat_ws('|', CAST(trip_id AS VARCHAR), CAST(driver_id AS VARCHAR)) AS row_key, count(*) AS row_count FROM driver_lists WHERE trip_id IS NULL GROUP BY 3
UNION ALL
SELECT 'driver_lists' AS table_name, 'driver_id' AS column_name, concat_ws('|', CAST(trip_id AS VARCHAR), CAST(driver_id AS VARCHAR)) AS row_key, count(*) AS row_count FROM driver_lists WHERE driver_id IS NULL GROUP BY 3
UNION ALL
SELECT 'driver_lists' AS table_name, 'start_time' AS column_name, concat_ws('|', CAST(trip_id AS VARCHAR), CAST(driver_id AS VARCHAR)) AS row_key, count(*) AS row_count FROM driver_lists WHERE start_time IS NULL GROUP BY 3
UNION ALL
SELECT 'driver_lists' AS table_name, 'end_time' AS column_name, concat_ws('|', CAST(trip_id AS VARCHAR), CAST(driver_id AS VARCHAR)) AS row_key, count(*) AS row_count FROM driver_lists WHERE end_time IS NULL GROUP BY 3
