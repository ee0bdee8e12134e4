-- Distinct whole id arrays and page and view sums over all event-session pairs within 5 days.
WITH p AS (
  SELECT s.sessionids, s.pagecount, s.viewcount
  FROM customer_events e
  JOIN customer_sessions s ON e.cid = s.cid
  WHERE e.eventdate IS NOT NULL AND s.sessiondate IS NOT NULL AND s.sessiondate - e.eventdate <= 5
)
SELECT CAST(count(DISTINCT sessionids) AS BIGINT) AS distinct_id_arrays,
       CAST(sum(pagecount) AS BIGINT) AS page_sum,
       CAST(sum(viewcount) AS BIGINT) AS view_sum
FROM p
