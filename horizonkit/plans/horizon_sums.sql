-- Page and view sums per horizon per customer event row.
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
SELECT a.cid, a.eventdate,
  CAST(coalesce(pa."PRE_7_PAGE_COUNT", 0) AS DOUBLE) AS "PRE_7_PAGE_COUNT",
  CAST(coalesce(pa."PRE_7_VIEW_COUNT", 0) AS DOUBLE) AS "PRE_7_VIEW_COUNT",
  CAST(coalesce(pa."PRE_28_PAGE_COUNT", 0) AS DOUBLE) AS "PRE_28_PAGE_COUNT",
  CAST(coalesce(pa."PRE_28_VIEW_COUNT", 0) AS DOUBLE) AS "PRE_28_VIEW_COUNT",
  CAST(coalesce(pa."PRE_61_PAGE_COUNT", 0) AS DOUBLE) AS "PRE_61_PAGE_COUNT",
  CAST(coalesce(pa."PRE_61_VIEW_COUNT", 0) AS DOUBLE) AS "PRE_61_VIEW_COUNT",
  CAST(coalesce(pa."PRE_92_PAGE_COUNT", 0) AS DOUBLE) AS "PRE_92_PAGE_COUNT",
  CAST(coalesce(pa."PRE_92_VIEW_COUNT", 0) AS DOUBLE) AS "PRE_92_VIEW_COUNT",
  CAST(coalesce(pa."PRE_182_PAGE_COUNT", 0) AS DOUBLE) AS "PRE_182_PAGE_COUNT",
  CAST(coalesce(pa."PRE_182_VIEW_COUNT", 0) AS DOUBLE) AS "PRE_182_VIEW_COUNT",
  CAST(coalesce(pa."PRE_365_PAGE_COUNT", 0) AS DOUBLE) AS "PRE_365_PAGE_COUNT",
  CAST(coalesce(pa."PRE_365_VIEW_COUNT", 0) AS DOUBLE) AS "PRE_365_VIEW_COUNT"
FROM a
LEFT JOIN pa ON pa.rid = a.rid
