-- Monthly revenue per company over details that name both an existing extension and refund.
WITH d AS (SELECT DISTINCT booking_id, ticket_id, extension_id, refund_id FROM booking_details),
x AS (
  SELECT b.company_id, CAST(year(tr.trip_date_time) AS INTEGER) AS year, strftime(tr.trip_date_time, '%B') AS month,
         tk.price, e.extension_fees AS fee, r.refund_amount AS refund
  FROM d
  JOIN tickets tk ON tk.ticket_id = d.ticket_id
  JOIN trips tr ON tr.trip_id = tk.trip_id
  JOIN buses b ON b.bus_id = tr.bus_id
  JOIN extensions e ON e.extension_id = d.extension_id
  JOIN refunds r ON r.refund_id = d.refund_id
  WHERE tr.trip_date_time BETWEEN TIMESTAMP '2024-01-01 00:00:00' AND TIMESTAMP '2025-12-31 00:00:00'
)
SELECT company_id, year, month,
       CAST(sum(price) AS DECIMAL(38,2)) AS gross_amount,
       CAST(sum(fee) AS DECIMAL(38,2)) AS extension_fees,
       CAST(sum(refund) AS DECIMAL(38,2)) AS refund_amount,
       CAST(sum(price) + sum(fee) - sum(refund) AS DECIMAL(38,2)) AS net_revenue
FROM x GROUP BY company_id, year, month
ORDER BY company_id, year, month
