-- Net revenue per active company over the 2024-2025 period, plus a grand-total row.
WITH d AS (SELECT DISTINCT booking_id, ticket_id, extension_id, refund_id FROM booking_details),
per AS (
  SELECT b.company_id, sum(tk.price + e.extension_fees - r.refund_amount) AS net
  FROM d
  JOIN tickets tk ON tk.ticket_id = d.ticket_id
  JOIN trips tr ON tr.trip_id = tk.trip_id
  JOIN buses b ON b.bus_id = tr.bus_id
  JOIN extensions e ON e.extension_id = d.extension_id
  JOIN refunds r ON r.refund_id = d.refund_id
  WHERE tr.trip_date_time BETWEEN TIMESTAMP '2024-01-01 00:00:00' AND TIMESTAMP '2025-12-31 00:00:00'
  GROUP BY b.company_id
),
active AS (
  SELECT c.company_id, c.company_name FROM companies c
  WHERE c.company_id IN (
    SELECT b.company_id FROM buses b JOIN trips tr ON tr.bus_id = b.bus_id
    WHERE tr.trip_date_time BETWEEN TIMESTAMP '2024-01-01 00:00:00' AND TIMESTAMP '2025-12-31 00:00:00')
),
rows AS (
  SELECT 'company' AS level, a.company_id, a.company_name,
         CAST(coalesce(per.net, 0) AS DECIMAL(38,2)) AS net_revenue, CAST(NULL AS BIGINT) AS company_count
  FROM active a LEFT JOIN per ON per.company_id = a.company_id
)
SELECT * FROM rows
UNION ALL
SELECT 'total', CAST(NULL AS BIGINT), CAST(NULL AS VARCHAR),
       CAST(coalesce(sum(net_revenue), 0) AS DECIMAL(38,2)), count(*)
FROM rows
