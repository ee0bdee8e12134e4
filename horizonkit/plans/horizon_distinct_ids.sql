-- Distinct session ids per horizon per customer event row.
WITH a AS (
  SELECT row_number() OVER () AS rid, cid, eventdate FROM customer_events
), s AS (
  SELECT cid, sessiondate, sessionids, pagecount, viewcount FROM customer_sessions
  WHERE cid IS NOT NULL AND sessiondate IS NOT NULL
), p AS (
  SELECT a.rid, s.sessiondate - a.eventdate AS off, s.pagecount, s.viewcount, s.sessionids
  FROM a JOIN s ON a.cid = s.cid
)
, ids AS (
  SELECT rid, off, unnest(sessionids) AS id FROM p
)
, ia AS (
  SELECT rid,
    count(DISTINCT id) FILTER (WHERE off <= 7) AS "PRE_7_sessions",
    count(DISTINCT id) FILTER (WHERE off <= 28) AS "PRE_28_sessions",
    count(DISTINCT id) FILTER (WHERE off <= 61) AS "PRE_61_sessions",
    count(DISTINCT id) FILTER (WHERE off <= 92) AS "PRE_92_sessions",
    count(DISTINCT id) FILTER (WHERE off <= 182) AS "PRE_182_sessions",
    count(DISTINCT id) FILTER (WHERE off <= 365) AS "PRE_365_sessions"
  FROM ids WHERE id IS NOT NULL GROUP BY rid
)
SELECT a.cid, a.eventdate,
  CAST(coalesce(ia."PRE_7_sessions", 0) AS DOUBLE) AS "PRE_7_sessions",
  CAST(coalesce(ia."PRE_28_sessions", 0) AS DOUBLE) AS "PRE_28_sessions",
  CAST(coalesce(ia."PRE_61_sessions", 0) AS DOUBLE) AS "PRE_61_sessions",
  CAST(coalesce(ia."PRE_92_sessions", 0) AS DOUBLE) AS "PRE_92_sessions",
  CAST(coalesce(ia."PRE_182_sessions", 0) AS DOUBLE) AS "PRE_182_sessions",
  CAST(coalesce(ia."PRE_365_sessions", 0) AS DOUBLE) AS "PRE_365_sessions"
FROM a
LEFT JOIN ia ON ia.rid = a.rid
