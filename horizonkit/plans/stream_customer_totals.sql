-- Per customer over all session rows: rows, page and view sums and the latest arrival time.
SELECT cid, count(*) AS session_rows,
       CAST(coalesce(sum(pagecount), 0) AS BIGINT) AS page_sum,
       CAST(coalesce(sum(viewcount), 0) AS BIGINT) AS view_sum,
       max(ingested_at) AS last_ingested_at
FROM customer_sessions
WHERE cid IS NOT NULL
GROUP BY cid
