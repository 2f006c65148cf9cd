-- Ticket count and mean fare per route and month over all tickets of End or Scheduled trips.
SELECT tr.start_terminal, tr.end_terminal, CAST(year(tr.trip_date_time) AS INTEGER) AS year,
       strftime(tr.trip_date_time, '%B') AS month, count(*) AS ticket_count,
       CAST(sum(tk.price) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS average_fare
FROM tickets tk JOIN trips tr ON tr.trip_id = tk.trip_id
WHERE tr.trip_status IN ('End', 'Scheduled')
  AND tr.trip_date_time BETWEEN TIMESTAMP '2024-01-01 00:00:00' AND TIMESTAMP '2025-12-31 00:00:00'
GROUP BY ALL
ORDER BY start_terminal COLLATE "C", end_terminal COLLATE "C", year, month COLLATE "C"
