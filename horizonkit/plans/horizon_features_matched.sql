-- Features of events whose customer has sessions; integer sums, no row count.
WITH a AS (
  SELECT row_number() OVER () AS rid, cid, eventdate FROM customer_events
  WHERE cid IN (SELECT cid FROM customer_sessions WHERE cid IS NOT NULL)
), s AS (
  SELECT cid, sessiondate, sessionids, pagecount, viewcount FROM customer_sessions
  WHERE cid IS NOT NULL AND sessiondate IS NOT NULL
), p AS (
  SELECT a.rid, s.sessiondate - a.eventdate AS off, s.pagecount, s.viewcount, s.sessionids
  FROM a JOIN s ON a.cid = s.cid
)
, pa AS (
  SELECT rid,
    sum(pagecount) FILTER (WHERE off <= 7) AS "PRE_7_PAGE_COUNT",
    sum(viewcount) FILTER (WHERE off <= 7) AS "PRE_7_VIEW_COUNT",
    sum(pagecount) FILTER (WHERE off <= 28) AS "PRE_28_PAGE_COUNT",
    sum(viewcount) FILTER (WHERE off <= 28) AS "PRE_28_VIEW_COUNT",
    sum(pagecount) FILTER (WHERE off <= 61) AS "PRE_61_PAGE_COUNT",
    sum(viewcount) FILTER (WHERE off <= 61) AS "PRE_61_VIEW_COUNT",
    sum(pagecount) FILTER (WHERE off <= 92) AS "PRE_92_PAGE_COUNT",
    sum(viewcount) FILTER (WHERE off <= 92) AS "PRE_92_VIEW_COUNT",
    sum(pagecount) FILTER (WHERE off <= 182) AS "PRE_182_PAGE_COUNT",
    sum(viewcount) FILTER (WHERE off <= 182) AS "PRE_182_VIEW_COUNT",
    sum(pagecount) FILTER (WHERE off <= 365) AS "PRE_365_PAGE_COUNT",
    sum(viewcount) FILTER (WHERE off <= 365) AS "PRE_365_VIEW_COUNT"
  FROM p GROUP BY rid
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
  CAST(coalesce(pa."PRE_7_PAGE_COUNT", 0) AS BIGINT) AS "PRE_7_PAGE_COUNT",
  CAST(coalesce(pa."PRE_7_VIEW_COUNT", 0) AS BIGINT) AS "PRE_7_VIEW_COUNT",
  CAST(coalesce(ia."PRE_28_sessions", 0) AS DOUBLE) AS "PRE_28_sessions",
  CAST(coalesce(pa."PRE_28_PAGE_COUNT", 0) AS BIGINT) AS "PRE_28_PAGE_COUNT",
  CAST(coalesce(pa."PRE_28_VIEW_COUNT", 0) AS BIGINT) AS "PRE_28_VIEW_COUNT",
  CAST(coalesce(ia."PRE_61_sessions", 0) AS DOUBLE) AS "PRE_61_sessions",
  CAST(coalesce(pa."PRE_61_PAGE_COUNT", 0) AS BIGINT) AS "PRE_61_PAGE_COUNT",
  CAST(coalesce(pa."PRE_61_VIEW_COUNT", 0) AS BIGINT) AS "PRE_61_VIEW_COUNT",
  CAST(coalesce(ia."PRE_92_sessions", 0) AS DOUBLE) AS "PRE_92_sessions",
  CAST(coalesce(pa."PRE_92_PAGE_COUNT", 0) AS BIGINT) AS "PRE_92_PAGE_COUNT",
  CAST(coalesce(pa."PRE_92_VIEW_COUNT", 0) AS BIGINT) AS "PRE_92_VIEW_COUNT",
  CAST(coalesce(ia."PRE_182_sessions", 0) AS DOUBLE) AS "PRE_182_sessions",
  CAST(coalesce(pa."PRE_182_PAGE_COUNT", 0) AS BIGINT) AS "PRE_182_PAGE_COUNT",
  CAST(coalesce(pa."PRE_182_VIEW_COUNT", 0) AS BIGINT) AS "PRE_182_VIEW_COUNT",
  CAST(coalesce(ia."PRE_365_sessions", 0) AS DOUBLE) AS "PRE_365_sessions",
  CAST(coalesce(pa."PRE_365_PAGE_COUNT", 0) AS BIGINT) AS "PRE_365_PAGE_COUNT",
  CAST(coalesce(pa."PRE_365_VIEW_COUNT", 0) AS BIGINT) AS "PRE_365_VIEW_COUNT"
FROM a
LEFT JOIN pa ON pa.rid = a.rid
LEFT JOIN ia ON ia.rid = a.rid
