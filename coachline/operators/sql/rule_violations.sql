-- Rows breaking a declared check rule; a rule over a null value passes.
SELECT DISTINCT 'payments' AS table_name, 'chk_payment_pos_amount' AS rule, CAST(payment_id AS VARCHAR) AS row_key FROM payments WHERE NOT coalesce(payment_amount >= 0, true)
UNION ALL
SELECT DISTINCT 'extensions' AS table_name, 'chk_ext_pos_fees' AS rule, CAST(extension_id AS VARCHAR) AS row_key FROM extensions WHERE NOT coalesce(extension_fees >= 0, true)
UNION ALL
SELECT DISTINCT 'extensions' AS table_name, 'chk_ext_date_range' AS rule, CAST(extension_id AS VARCHAR) AS row_key FROM extensions WHERE NOT coalesce(extend_from <= extend_to, true)
UNION ALL
SELECT DISTINCT 'refunds' AS table_name, 'chk_ref_pos_fees' AS rule, CAST(refund_id AS VARCHAR) AS row_key FROM refunds WHERE NOT coalesce(refund_amount >= 0, true)
UNION ALL
SELECT DISTINCT 'companies' AS table_name, 'chk_comp_pos_rvn' AS rule, CAST(company_id AS VARCHAR) AS row_key FROM companies WHERE NOT coalesce(company_revenue >= 0, true)
UNION ALL
SELECT DISTINCT 'buses' AS table_name, 'chk_bus_pos_cap' AS rule, CAST(bus_id AS VARCHAR) AS row_key FROM buses WHERE NOT coalesce(bus_capacity >= 0, true)
UNION ALL
SELECT DISTINCT 'buses' AS table_name, 'chk_bus_pos_cc' AS rule, CAST(bus_id AS VARCHAR) AS row_key FROM buses WHERE NOT coalesce(bus_cc >= 0, true)
UNION ALL
SELECT DISTINCT 'buses' AS table_name, 'chk_bus_pos_td' AS rule, CAST(bus_id AS VARCHAR) AS row_key FROM buses WHERE NOT coalesce(travelled_distance >= 0, true)
UNION ALL
SELECT DISTINCT 'trips' AS table_name, 'chk_tp_pos_seat' AS rule, CAST(trip_id AS VARCHAR) AS row_key FROM trips WHERE NOT coalesce(available_seats >= 0, true)
UNION ALL
SELECT DISTINCT 'tickets' AS table_name, 'chk_t_pos_price' AS rule, CAST(ticket_id AS VARCHAR) AS row_key FROM tickets WHERE NOT coalesce(price >= 0, true)
UNION ALL
SELECT DISTINCT 'driver_lists' AS table_name, 'chk_dl_max_duration' AS rule, concat_ws('|', CAST(trip_id AS VARCHAR), CAST(driver_id AS VARCHAR)) AS row_key FROM driver_lists WHERE NOT coalesce(end_time <= start_time + INTERVAL 43200 SECOND, true)
