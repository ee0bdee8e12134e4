-- Customer event rows whose customer is null or has no session row at all.
SELECT e.*
FROM customer_events e
WHERE e.cid IS NULL OR NOT EXISTS (SELECT 1 FROM customer_sessions s WHERE s.cid = e.cid)
