-- Per customer and day: rows, page and view sums, distinct ids and ids seen on no earlier day.
WITH s AS (
  SELECT * FROM customer_sessions WHERE cid IS NOT NULL AND sessiondate IS NOT NULL
), st AS (
  SELECT cid, sessiondate, count(*) AS session_rows,
         coalesce(sum(pagecount), 0) AS page_sum, coalesce(sum(viewcount), 0) AS view_sum
  FROM s GROUP BY cid, sessiondate
), t AS (
  SELECT DISTINCT cid, sessiondate, id
  FROM (SELECT cid, sessiondate, unnest(sessionids) AS id FROM s)
  WHERE id IS NOT NULL
), d AS (
  SELECT cid, sessiondate, count(*) AS distinct_ids FROM t GROUP BY cid, sessiondate
), f AS (
  SELECT cid, id, min(sessiondate) AS sessiondate FROM t GROUP BY cid, id
), n AS (
  SELECT cid, sessiondate, count(*) AS new_ids FROM f GROUP BY cid, sessiondate
)
SELECT st.cid, st.sessiondate, st.session_rows,
       CAST(st.page_sum AS BIGINT) AS page_sum, CAST(st.view_sum AS BIGINT) AS view_sum,
       CAST(coalesce(d.distinct_ids, 0) AS BIGINT) AS distinct_ids,
       CAST(coalesce(n.new_ids, 0) AS BIGINT) AS new_ids
FROM st
LEFT JOIN d ON d.cid = st.cid AND d.sessiondate = st.sessiondate
LEFT JOIN n ON n.cid = st.cid AND n.sessiondate = st.sessiondate
