-- Companies owning a bus with a trip in the 2024-2025 report period.
SELECT c.company_id, c.company_name
FROM companies c
WHERE c.company_id IN (
  SELECT b.company_id FROM buses b JOIN trips tr ON tr.bus_id = b.bus_id
  WHERE tr.trip_date_time BETWEEN TIMESTAMP '2024-01-01 00:00:00' AND TIMESTAMP '2025-12-31 00:00:00')
ORDER BY c.company_name COLLATE "C", c.company_id
