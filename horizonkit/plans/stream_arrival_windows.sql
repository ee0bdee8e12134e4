-- Session rows and pages per hour of arrival time.
SELECT date_trunc('hour', ingested_at) AS window_start, count(*) AS session_rows,
       CAST(coalesce(sum(pagecount), 0) AS BIGINT) AS page_sum
FROM customer_sessions
GROUP BY 1
