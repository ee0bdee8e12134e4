-- Distinct events and customers per event type, lower-cased with surrounding white space
-- (ASCII white space and Unicode separators such as the no-break space) removed.
SELECT lower(regexp_replace(event_type, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g')) AS event_type,
       count(DISTINCT event_id) AS events, count(DISTINCT cid) AS customers
FROM customer_events
GROUP BY 1
