-- Routes with an End or Scheduled trip (exact text) in the 2024-2025 period.
SELECT DISTINCT start_terminal, end_terminal FROM trips
WHERE trip_status IN ('End', 'Scheduled')
  AND trip_date_time BETWEEN TIMESTAMP '2024-01-01 00:00:00' AND TIMESTAMP '2025-12-31 00:00:00'
ORDER BY start_terminal COLLATE "C", end_terminal COLLATE "C"
