-- Per customer and session id: first and last day seen and number of occurrences.
SELECT cid, id, min(sessiondate) AS first_day, max(sessiondate) AS last_day, count(*) AS occurrences
FROM (
  SELECT cid, sessiondate, unnest(sessionids) AS id
  FROM customer_sessions
  WHERE cid IS NOT NULL AND sessiondate IS NOT NULL
)
WHERE id IS NOT NULL
GROUP BY cid, id
