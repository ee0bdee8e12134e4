-- Left pairing of events and sessions grouped by customer and the 5- and 15-day flags.
WITH p AS (
  SELECT e.cid, s.cid AS cid2,
         s.sessiondate - e.eventdate <= 5 AS within_5,
         s.sessiondate - e.eventdate <= 15 AS within_15
  FROM customer_events e
  LEFT JOIN customer_sessions s ON e.cid = s.cid
)
SELECT cid, within_5, within_15,
       coalesce(list(cid2) FILTER (WHERE cid2 IS NOT NULL), CAST([] AS BIGINT[])) AS matched_keys
FROM p
GROUP BY cid, within_5, within_15
