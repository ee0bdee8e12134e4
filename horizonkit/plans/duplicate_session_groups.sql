-- Session rows that occur at least twice, nulls equal, with their number of copies.
SELECT cid, sessiondate, sessionids, pagecount, viewcount, ingested_at, count(*) AS copies
FROM customer_sessions
GROUP BY cid, sessiondate, sessionids, pagecount, viewcount, ingested_at
HAVING count(*) >= 2
