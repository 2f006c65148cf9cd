WITH o AS (SELECT year(trip_date_time) AS y, month(trip_date_time) AS m, trip_id, list(trips ORDER BY trips) AS v, count(*) AS n FROM trips GROUP BY ALL),
n AS (SELECT year(trip_date_time) AS y, month(trip_date_time) AS m, trip_id, list(trips_next ORDER BY trips_next) AS v, count(*) AS n FROM trips_next GROUP BY ALL)
SELECT CAST(coalesce(o.y, n.y) AS INTEGER) AS year, CAST(coalesce(o.m, n.m) AS INTEGER) AS month,
       CAST(coalesce(sum(o.n), 0) AS BIGINT) AS old_rows, CAST(coalesce(sum(n.n), 0) AS BIGINT) AS new_rows,
       count(*) FILTER (o.v IS DISTINCT FROM n.v) AS changed_rows,
       count(*) FILTER (o.v IS DISTINCT FROM n.v) > 0 AS rewritten
FROM o FULL JOIN n ON o.trip_id IS NOT DISTINCT FROM n.trip_id AND o.y IS NOT DISTINCT FROM n.y AND o.m IS NOT DISTINCT FROM n.m
GROUP BY ALL
