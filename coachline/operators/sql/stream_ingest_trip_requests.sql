SELECT DISTINCT *, CASE WHEN kind IN ('cancel', 'issue', 'status') THEN kind ELSE 'quarantine' END AS target
FROM request_feed
