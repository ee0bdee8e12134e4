-- Per customer and day: rows, page and view sums and distinct ids of the day's arrays.
WITH s AS (
  SELECT * FROM customer_sessions WHERE cid IS NOT NULL AND sessiondate IS NOT NULL
), st AS (
  SELECT cid, sessiondate, count(*) AS session_rows,
         coalesce(sum(pagecount), 0) AS page_sum, coalesce(sum(viewcount), 0) AS view_sum
  FROM s GROUP BY cid, sessiondate
), d AS (
  SELECT cid, sessiondate, count(DISTINCT id) AS distinct_ids
  FROM (SELECT cid, sessiondate, unnest(sessionids) AS id FROM s)
  WHERE id IS NOT NULL GROUP BY cid, sessiondate
)
SELECT st.cid, st.sessiondate, st.session_rows,
       CAST(st.page_sum AS BIGINT) AS page_sum, CAST(st.view_sum AS BIGINT) AS view_sum,
       CAST(coalesce(d.distinct_ids, 0) AS BIGINT) AS distinct_ids
FROM st LEFT JOIN d ON d.cid = st.cid AND d.sessiondate = st.sessiondate
