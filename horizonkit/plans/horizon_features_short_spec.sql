-- Distinct ids and session rows over the short spec's horizons 1, 3 and 14.
WITH a AS (
  SELECT row_number() OVER () AS rid, cid, eventdate FROM customer_events
), s AS (
  SELECT cid, sessiondate, sessionids, pagecount, viewcount FROM customer_sessions
  WHERE cid IS NOT NULL AND sessiondate IS NOT NULL
), p AS (
  SELECT a.rid, s.sessiondate - a.eventdate AS off, s.pagecount, s.viewcount, s.sessionids
  FROM a JOIN s ON a.cid = s.cid
)
, pa AS (
  SELECT rid,
    count(*) FILTER (WHERE off <= 1) AS "PRE_1_ROW_COUNT",
    count(*) FILTER (WHERE off <= 3) AS "PRE_3_ROW_COUNT",
    count(*) FILTER (WHERE off <= 14) AS "PRE_14_ROW_COUNT"
  FROM p GROUP BY rid
)
, ids AS (
  SELECT rid, off, unnest(sessionids) AS id FROM p
)
, ia AS (
  SELECT rid,
    count(DISTINCT id) FILTER (WHERE off <= 1) AS "PRE_1_sessions",
    count(DISTINCT id) FILTER (WHERE off <= 3) AS "PRE_3_sessions",
    count(DISTINCT id) FILTER (WHERE off <= 14) AS "PRE_14_sessions"
  FROM ids WHERE id IS NOT NULL GROUP BY rid
)
SELECT a.cid, a.eventdate,
  CAST(coalesce(ia."PRE_1_sessions", 0) AS DOUBLE) AS "PRE_1_sessions",
  CAST(coalesce(pa."PRE_1_ROW_COUNT", 0) AS DOUBLE) AS "PRE_1_ROW_COUNT",
  CAST(coalesce(ia."PRE_3_sessions", 0) AS DOUBLE) AS "PRE_3_sessions",
  CAST(coalesce(pa."PRE_3_ROW_COUNT", 0) AS DOUBLE) AS "PRE_3_ROW_COUNT",
  CAST(coalesce(ia."PRE_14_sessions", 0) AS DOUBLE) AS "PRE_14_sessions",
  CAST(coalesce(pa."PRE_14_ROW_COUNT", 0) AS DOUBLE) AS "PRE_14_ROW_COUNT"
FROM a
LEFT JOIN pa ON pa.rid = a.rid
LEFT JOIN ia ON ia.rid = a.rid
