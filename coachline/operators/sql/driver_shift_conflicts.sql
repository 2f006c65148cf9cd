WITH shifts AS (SELECT DISTINCT trip_id, driver_id, start_time, end_time FROM driver_lists WHERE end_time > start_time)
SELECT a.driver_id, a.trip_id AS first_trip_id, b.trip_id AS second_trip_id,
       greatest(a.start_time, b.start_time) AS overlap_start, least(a.end_time, b.end_time) AS overlap_end
FROM shifts a JOIN shifts b
  ON a.driver_id = b.driver_id AND a.trip_id < b.trip_id AND a.start_time < b.end_time AND b.start_time < a.end_time
