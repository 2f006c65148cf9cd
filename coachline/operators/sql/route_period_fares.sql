-- Mean fare per active route over the 2024-2025 period, with the number of routes.
WITH kept AS (
  SELECT * FROM trips
  WHERE trip_status IN ('End', 'Scheduled')
    AND trip_date_time BETWEEN TIMESTAMP '2024-01-01 00:00:00' AND TIMESTAMP '2025-12-31 00:00:00'
),
routes AS (SELECT DISTINCT start_terminal, end_terminal FROM kept),
sums AS (
  SELECT k.start_terminal, k.end_terminal, count(*) AS n, sum(tk.price) AS s
  FROM tickets tk JOIN kept k ON k.trip_id = tk.trip_id GROUP BY ALL
)
SELECT r.start_terminal, r.end_terminal, CAST(coalesce(s.n, 0) AS BIGINT) AS ticket_count,
       CASE WHEN s.n > 0 THEN CAST(s.s AS DOUBLE) / CAST(s.n AS DOUBLE) END AS average_fare,
       (SELECT count(*) FROM routes) AS route_count
FROM routes r LEFT JOIN sums s ON s.start_terminal = r.start_terminal AND s.end_terminal = r.end_terminal
