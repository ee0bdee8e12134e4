-- Per horizon: event rows, event rows with any qualifying session, and totals over event rows.
WITH a AS (
  SELECT row_number() OVER () AS rid, cid, eventdate FROM customer_events
), h AS (
  SELECT unnest([7, 28, 61, 92, 182, 365]) AS r
), p AS (
  SELECT a.rid, s.sessiondate - a.eventdate AS off, s.pagecount, s.viewcount
  FROM a JOIN customer_sessions s ON a.cid = s.cid
  WHERE s.sessiondate IS NOT NULL AND a.eventdate IS NOT NULL
), q AS (
  SELECT h.r, p.rid, count(*) AS n, sum(p.pagecount) AS pg, sum(p.viewcount) AS vw
  FROM h JOIN p ON p.off <= h.r
  GROUP BY h.r, p.rid
)
SELECT CAST(h.r AS INTEGER) AS horizon_days,
       CAST((SELECT count(*) FROM a) AS BIGINT) AS anchors,
       CAST(count(q.rid) AS BIGINT) AS covered,
       CAST(coalesce(sum(q.n), 0) AS BIGINT) AS session_rows,
       CAST(coalesce(sum(q.pg), 0) AS BIGINT) AS page_sum,
       CAST(coalesce(sum(q.vw), 0) AS BIGINT) AS view_sum
FROM h LEFT JOIN q ON q.r = h.r
GROUP BY h.r
