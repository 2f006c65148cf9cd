-- A consecutive id per distinct request seq, in seq order, from 100000.
SELECT seq, CAST(99999 + dense_rank() OVER (ORDER BY seq) AS BIGINT) AS request_id
FROM (SELECT DISTINCT seq FROM trip_requests WHERE seq IS NOT NULL)
