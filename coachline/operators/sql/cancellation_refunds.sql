-- New refunds of bulk cancellation: full fare, the payment's method, ids in (seq, booking, ticket) order.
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
),
d AS (
  SELECT DISTINCT booking_id, ticket_id FROM booking_details
  WHERE refund_id IS NULL AND extension_id IS NULL AND upper(status) IN ('BOOKED', 'TRANSFERRED')
),
cand AS (
  SELECT o.seq, d.booking_id, d.ticket_id, tk.trip_id, tk.price, p.payment_method
  FROM d JOIN tickets tk ON tk.ticket_id = d.ticket_id
  JOIN o ON o.trip_id = tk.trip_id AND o.reason IS NULL
  JOIN bookings b ON b.booking_id = d.booking_id
  JOIN payments p ON p.payment_id = b.payment_id
),
base AS (SELECT greatest(10555, coalesce(max(refund_id) + 1, 10555)) AS start FROM refunds)
SELECT CAST(base.start - 1 + row_number() OVER (ORDER BY seq, booking_id, ticket_id) AS BIGINT) AS refund_id,
       booking_id, ticket_id, trip_id, TIMESTAMP '2026-01-15 10:30:00' AS refund_date_time,
       CAST(price AS DECIMAL(10,2)) AS refund_amount, payment_method AS refund_method
FROM cand, base
