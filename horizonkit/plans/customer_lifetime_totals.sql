-- Per customer over all session rows: rows, sums, distinct ids, first and last day.
WITH s AS (
  SELECT * FROM customer_sessions WHERE cid IS NOT NULL
), st AS (
  SELECT cid, count(*) AS session_rows,
         coalesce(sum(pagecount), 0) AS page_sum, coalesce(sum(viewcount), 0) AS view_sum,
         min(sessiondate) AS first_day, max(sessiondate) AS last_day
  FROM s GROUP BY cid
), d AS (
  SELECT cid, count(DISTINCT id) AS distinct_ids
  FROM (SELECT cid, unnest(sessionids) AS id FROM s)
  WHERE id IS NOT NULL GROUP BY cid
)
SELECT st.cid, st.session_rows, CAST(st.page_sum AS BIGINT) AS page_sum, CAST(st.view_sum AS BIGINT) AS view_sum,
       CAST(coalesce(d.distinct_ids, 0) AS BIGINT) AS distinct_ids, st.first_day, st.last_day
FROM st LEFT JOIN d ON d.cid = st.cid
