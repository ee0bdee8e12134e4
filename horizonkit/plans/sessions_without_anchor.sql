-- Customers with session rows but no event, with rows and page and view sums.
SELECT cid, count(*) AS session_rows,
       CAST(coalesce(sum(pagecount), 0) AS BIGINT) AS page_sum,
       CAST(coalesce(sum(viewcount), 0) AS BIGINT) AS view_sum
FROM customer_sessions s
WHERE cid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customer_events e WHERE e.cid = s.cid)
GROUP BY cid
