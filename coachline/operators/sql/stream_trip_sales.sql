WITH changes AS (
  SELECT DISTINCT ON (seq) * FROM detail_changes
  WHERE seq IS NOT NULL AND (
    (action = 'INSERT' AND before IS NULL AND after IS NOT NULL) OR (action = 'DELETE' AND before IS NOT NULL AND after IS NULL)
    OR (action = 'UPDATE' AND before IS NOT NULL AND after IS NOT NULL))
),
seats AS (
  SELECT 1 AS sign, ticket_id, status, refund_id FROM (SELECT DISTINCT booking_id, ticket_id, status, refund_id FROM booking_details)
  UNION ALL SELECT -1, before.ticket_id, before.status, before.refund_id FROM changes WHERE before IS NOT NULL
  UNION ALL SELECT 1, after.ticket_id, after.status, after.refund_id FROM changes WHERE after IS NOT NULL
),
active AS (SELECT ticket_id, sum(sign) AS n FROM seats WHERE refund_id IS NULL AND upper(status) IN ('BOOKED', 'TRANSFERRED') GROUP BY 1)
SELECT trip_id, CAST(coalesce(sum(n), 0) AS BIGINT) AS passenger_count, CAST(coalesce(sum(n * price), 0) AS DECIMAL(38,2)) AS revenue
FROM tickets LEFT JOIN active USING (ticket_id) GROUP BY trip_id
