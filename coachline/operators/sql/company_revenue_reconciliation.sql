-- Stored company revenue against the net revenue of its ended trips.
WITH d AS (SELECT DISTINCT booking_id, ticket_id, extension_id, refund_id FROM booking_details),
net AS (
  SELECT tk.trip_id, sum(tk.price + coalesce(e.extension_fees, 0) - coalesce(r.refund_amount, 0)) AS net
  FROM d JOIN tickets tk ON tk.ticket_id = d.ticket_id
  LEFT JOIN extensions e ON e.extension_id = d.extension_id
  LEFT JOIN refunds r ON r.refund_id = d.refund_id
  WHERE d.booking_id IN (SELECT booking_id FROM bookings)
  GROUP BY tk.trip_id
),
per AS (
  SELECT b.company_id, sum(coalesce(net.net, 0)) AS rec
  FROM trips tr JOIN buses b ON b.bus_id = tr.bus_id LEFT JOIN net ON net.trip_id = tr.trip_id
  WHERE upper(tr.trip_status) = 'END'
  GROUP BY b.company_id
)
SELECT c.company_id, c.company_name, c.company_revenue AS stored_revenue,
       CAST(coalesce(per.rec, 0) AS DECIMAL(38,2)) AS recomputed_revenue,
       CAST(c.company_revenue - coalesce(per.rec, 0) AS DECIMAL(38,2)) AS difference
FROM companies c LEFT JOIN per ON per.company_id = c.company_id
