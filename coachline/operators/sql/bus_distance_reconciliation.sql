-- Stored travelled distance of each bus against the distance of its ended trips.
WITH per AS (
  SELECT bus_id, sum(distance) AS d FROM trips WHERE upper(trip_status) = 'END' GROUP BY bus_id
)
SELECT b.bus_id, b.travelled_distance AS stored_distance,
       CAST(coalesce(per.d, 0) AS DECIMAL(38,2)) AS recomputed_distance,
       CAST(b.travelled_distance - coalesce(per.d, 0) AS DECIMAL(38,2)) AS difference
FROM buses b LEFT JOIN per ON per.bus_id = b.bus_id
