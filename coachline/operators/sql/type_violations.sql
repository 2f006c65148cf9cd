-- Values over their declared length in characters or size in integer digits.
SELECT DISTINCT 'companies' AS table_name, 'company_name' AS column_name, CAST(company_id AS VARCHAR) AS row_key FROM companies WHERE length(company_name) > 100
UNION ALL
SELECT DISTINCT 'companies' AS table_name, 'contact_no' AS column_name, CAST(company_id AS VARCHAR) AS row_key FROM companies WHERE length(contact_no) > 20
UNION ALL
SELECT DISTINCT 'companies' AS table_name, 'company_address' AS column_name, CAST(company_id AS VARCHAR) AS row_key FROM companies WHERE length(company_address) > 255
UNION ALL
SELECT DISTINCT 'companies' AS table_name, 'company_revenue' AS column_name, CAST(company_id AS VARCHAR) AS row_key FROM companies WHERE abs(company_revenue) >= 10000000000
UNION ALL
SELECT DISTINCT 'buses' AS table_name, 'bus_plate' AS column_name, CAST(bus_id AS VARCHAR) AS row_key FROM buses WHERE length(bus_plate) > 20
UNION ALL
SELECT DISTINCT 'buses' AS table_name, 'bus_type' AS column_name, CAST(bus_id AS VARCHAR) AS row_key FROM buses WHERE length(bus_type) > 50
UNION ALL
SELECT DISTINCT 'buses' AS table_name, 'bus_capacity' AS column_name, CAST(bus_id AS VARCHAR) AS row_key FROM buses WHERE abs(bus_capacity) >= 1000
UNION ALL
SELECT DISTINCT 'buses' AS table_name, 'bus_cc' AS column_name, CAST(bus_id AS VARCHAR) AS row_key FROM buses WHERE abs(bus_cc) >= 10000
UNION ALL
SELECT DISTINCT 'buses' AS table_name, 'travelled_distance' AS column_name, CAST(bus_id AS VARCHAR) AS row_key FROM buses WHERE abs(travelled_distance) >= 100000000
UNION ALL
SELECT DISTINCT 'trips' AS table_name, 'start_terminal' AS column_name, CAST(trip_id AS VARCHAR) AS row_key FROM trips WHERE length(start_terminal) > 100
UNION ALL
SELECT DISTINCT 'trips' AS table_name, 'end_terminal' AS column_name, CAST(trip_id AS VARCHAR) AS row_key FROM trips WHERE length(end_terminal) > 100
UNION ALL
SELECT DISTINCT 'trips' AS table_name, 'trip_status' AS column_name, CAST(trip_id AS VARCHAR) AS row_key FROM trips WHERE length(trip_status) > 20
UNION ALL
SELECT DISTINCT 'trips' AS table_name, 'available_seats' AS column_name, CAST(trip_id AS VARCHAR) AS row_key FROM trips WHERE abs(available_seats) >= 1000
UNION ALL
SELECT DISTINCT 'trips' AS table_name, 'distance' AS column_name, CAST(trip_id AS VARCHAR) AS row_key FROM trips WHERE abs(distance) >= 100000000
UNION ALL
SELECT DISTINCT 'tickets' AS table_name, 'seat_no' AS column_name, CAST(ticket_id AS VARCHAR) AS row_key FROM tickets WHERE length(seat_no) > 10
UNION ALL
SELECT DISTINCT 'tickets' AS table_name, 'price' AS column_name, CAST(ticket_id AS VARCHAR) AS row_key FROM tickets WHERE abs(price) >= 100000
UNION ALL
SELECT DISTINCT 'booking_details' AS table_name, 'passenger_name' AS column_name, concat_ws('|', CAST(booking_id AS VARCHAR), CAST(ticket_id AS VARCHAR)) AS row_key FROM booking_details WHERE length(passenger_name) > 50
UNION ALL
SELECT DISTINCT 'booking_details' AS table_name, 'passenger_ic' AS column_name, concat_ws('|', CAST(booking_id AS VARCHAR), CAST(ticket_id AS VARCHAR)) AS row_key FROM booking_details WHERE length(passenger_ic) > 20
UNION ALL
SELECT DISTINCT 'booking_details' AS table_name, 'status' AS column_name, concat_ws('|', CAST(booking_id AS VARCHAR), CAST(ticket_id AS VARCHAR)) AS row_key FROM booking_details WHERE length(status) > 20
UNION ALL
SELECT DISTINCT 'payments' AS table_name, 'payment_method' AS column_name, CAST(payment_id AS VARCHAR) AS row_key FROM payments WHERE length(payment_method) > 50
UNION ALL
SELECT DISTINCT 'payments' AS table_name, 'payment_amount' AS column_name, CAST(payment_id AS VARCHAR) AS row_key FROM payments WHERE abs(payment_amount) >= 100000000
UNION ALL
SELECT DISTINCT 'extensions' AS table_name, 'extension_fees' AS column_name, CAST(extension_id AS VARCHAR) AS row_key FROM extensions WHERE abs(extension_fees) >= 1000
UNION ALL
SELECT DISTINCT 'refunds' AS table_name, 'refund_method' AS column_name, CAST(refund_id AS VARCHAR) AS row_key FROM refunds WHERE length(refund_method) > 50
UNION ALL
SELECT DISTINCT 'refunds' AS table_name, 'refund_amount' AS column_name, CAST(refund_id AS VARCHAR) AS row_key FROM refunds WHERE abs(refund_amount) >= 100000000
