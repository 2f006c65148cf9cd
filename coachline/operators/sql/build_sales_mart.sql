SELECT d.booking_id, d.ticket_id, t.trip_id, p.trip_date_time, p.start_terminal, p.end_terminal, p.bus_id, b.company_id,
       k.booking_date_time, k.member_id,
       d.refund_id IS NULL AND coalesce(upper(d.status) IN ('BOOKED', 'TRANSFERRED'), false) AS active,
       t.price, e.extension_fees, r.refund_amount,
       coalesce(t.price, 0) + coalesce(e.extension_fees, 0) - coalesce(r.refund_amount, 0) AS net_amount
FROM (SELECT DISTINCT booking_id, ticket_id, status, extension_id, refund_id FROM booking_details) d
LEFT JOIN tickets t ON t.ticket_id = d.ticket_id
LEFT JOIN trips p ON p.trip_id = t.trip_id
LEFT JOIN buses b ON b.bus_id = p.bus_id
LEFT JOIN bookings k ON k.booking_id = d.booking_id
LEFT JOIN extensions e ON e.extension_id = d.extension_id
LEFT JOIN refunds r ON r.refund_id = d.refund_id
