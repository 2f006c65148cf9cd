-- Outcomes of cancel requests: the first request on an open trip is accepted.
WITH r AS (SELECT DISTINCT seq, trip_id FROM trip_requests WHERE kind = 'cancel' AND seq IS NOT NULL),
x AS (
  SELECT r.seq, r.trip_id, t.trip_id IS NOT NULL AS found, upper(t.trip_status) AS st
  FROM r LEFT JOIN trips t ON t.trip_id = r.trip_id
),
f AS (
  SELECT min(seq) AS first_seq FROM x
  WHERE found AND st NOT IN ('CANCELLED', 'END') GROUP BY trip_id
),
o AS (
  SELECT x.seq, x.trip_id,
    CASE WHEN NOT x.found THEN 'TRIP_NOT_FOUND' WHEN x.st = 'CANCELLED' THEN 'ALREADY_CANCELLED'
         WHEN x.st = 'END' THEN 'ALREADY_ENDED' WHEN f.first_seq IS NULL THEN 'ALREADY_CANCELLED' END AS reason,
    CAST(CASE WHEN NOT x.found THEN -20001 WHEN x.st = 'CANCELLED' THEN -20002
         WHEN x.st = 'END' THEN -20003 WHEN f.first_seq IS NULL THEN -20002 END AS INTEGER) AS code
  FROM x LEFT JOIN f ON f.first_seq = x.seq
)
SELECT seq, trip_id, reason IS NULL AS accepted, reason, code FROM o
