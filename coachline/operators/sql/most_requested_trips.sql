-- The twenty trips with the most distinct requests.
WITH c AS (
  SELECT trip_id, count(DISTINCT seq) AS request_count FROM trip_requests
  WHERE trip_id IS NOT NULL GROUP BY trip_id
),
r AS (SELECT CAST(row_number() OVER (ORDER BY request_count DESC, trip_id) AS INTEGER) AS rank, * FROM c)
SELECT rank, trip_id, request_count, trip_id IN (SELECT trip_id FROM trips) AS known
FROM r WHERE rank <= 20 ORDER BY rank
