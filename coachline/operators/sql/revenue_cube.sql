WITH details AS (SELECT DISTINCT booking_id, ticket_id, extension_id, refund_id FROM booking_details),
sales AS (
  SELECT b.company_id, t.start_terminal, t.end_terminal, year(t.trip_date_time) AS y, month(t.trip_date_time) AS m,
         coalesce(k.price, 0) + coalesce(e.extension_fees, 0) - coalesce(r.refund_amount, 0) AS net
  FROM details d
  JOIN tickets k USING (ticket_id)
  JOIN trips t USING (trip_id)
  JOIN buses b USING (bus_id)
  LEFT JOIN extensions e USING (extension_id)
  LEFT JOIN refunds r USING (refund_id)
)
SELECT company_id, start_terminal, end_terminal, CAST(y AS INTEGER) AS year, CAST(m AS INTEGER) AS month,
       count(net) AS sale_count, CAST(coalesce(sum(net), 0) AS DECIMAL(38,2)) AS net_amount
FROM sales
GROUP BY GROUPING SETS (
  (company_id, start_terminal, end_terminal, y, m), (company_id, start_terminal, end_terminal), (company_id, y, m),
  (start_terminal, end_terminal, y, m), (company_id), (start_terminal, end_terminal), (y, m), ()
)
