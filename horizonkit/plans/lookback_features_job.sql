-- Features over the days up to each event, from sessions that had arrived when it was recorded.
WITH e AS (
  SELECT event_id, any_value(cid) AS cid, any_value(eventdate) AS eventdate, any_value(recorded_at) AS recorded_at
  FROM customer_events GROUP BY event_id
), p AS (
  SELECT e.event_id, e.eventdate - s.sessiondate AS back, s.sessionids, s.pagecount, s.viewcount
  FROM e JOIN customer_sessions s ON s.cid = e.cid AND s.sessiondate BETWEEN e.eventdate - 365 AND e.eventdate
    AND s.ingested_at <= e.recorded_at
), i AS (
  SELECT event_id, id, min(back) AS back FROM (SELECT event_id, back, unnest(sessionids) AS id FROM p) WHERE id IS NOT NULL GROUP BY ALL
), n AS (
  SELECT event_id,
    count(*) FILTER (WHERE back <= 7) AS "PRE_7_sessions",
    count(*) FILTER (WHERE back <= 28) AS "PRE_28_sessions",
    count(*) FILTER (WHERE back <= 61) AS "PRE_61_sessions",
    count(*) FILTER (WHERE back <= 92) AS "PRE_92_sessions",
    count(*) FILTER (WHERE back <= 182) AS "PRE_182_sessions",
    count(*) FILTER (WHERE back <= 365) AS "PRE_365_sessions"
  FROM i GROUP BY event_id
), t AS (
  SELECT event_id,
    sum(pagecount) FILTER (WHERE back <= 7) AS "PRE_7_PAGE_COUNT", sum(viewcount) FILTER (WHERE back <= 7) AS "PRE_7_VIEW_COUNT",
    count(*) FILTER (WHERE back <= 7) AS "PRE_7_ROW_COUNT",
    sum(pagecount) FILTER (WHERE back <= 28) AS "PRE_28_PAGE_COUNT", sum(viewcount) FILTER (WHERE back <= 28) AS "PRE_28_VIEW_COUNT",
    count(*) FILTER (WHERE back <= 28) AS "PRE_28_ROW_COUNT",
    sum(pagecount) FILTER (WHERE back <= 61) AS "PRE_61_PAGE_COUNT", sum(viewcount) FILTER (WHERE back <= 61) AS "PRE_61_VIEW_COUNT",
    count(*) FILTER (WHERE back <= 61) AS "PRE_61_ROW_COUNT",
    sum(pagecount) FILTER (WHERE back <= 92) AS "PRE_92_PAGE_COUNT", sum(viewcount) FILTER (WHERE back <= 92) AS "PRE_92_VIEW_COUNT",
    count(*) FILTER (WHERE back <= 92) AS "PRE_92_ROW_COUNT",
    sum(pagecount) FILTER (WHERE back <= 182) AS "PRE_182_PAGE_COUNT", sum(viewcount) FILTER (WHERE back <= 182) AS "PRE_182_VIEW_COUNT",
    count(*) FILTER (WHERE back <= 182) AS "PRE_182_ROW_COUNT",
    sum(pagecount) FILTER (WHERE back <= 365) AS "PRE_365_PAGE_COUNT", sum(viewcount) FILTER (WHERE back <= 365) AS "PRE_365_VIEW_COUNT",
    count(*) FILTER (WHERE back <= 365) AS "PRE_365_ROW_COUNT"
  FROM p GROUP BY event_id
)
SELECT e.event_id, e.cid, e.eventdate,
  coalesce("PRE_7_sessions", 0)::DOUBLE AS "PRE_7_sessions", coalesce("PRE_7_PAGE_COUNT", 0)::DOUBLE AS "PRE_7_PAGE_COUNT", coalesce("PRE_7_VIEW_COUNT", 0)::DOUBLE AS "PRE_7_VIEW_COUNT", coalesce("PRE_7_ROW_COUNT", 0)::DOUBLE AS "PRE_7_ROW_COUNT",
  coalesce("PRE_28_sessions", 0)::DOUBLE AS "PRE_28_sessions", coalesce("PRE_28_PAGE_COUNT", 0)::DOUBLE AS "PRE_28_PAGE_COUNT", coalesce("PRE_28_VIEW_COUNT", 0)::DOUBLE AS "PRE_28_VIEW_COUNT", coalesce("PRE_28_ROW_COUNT", 0)::DOUBLE AS "PRE_28_ROW_COUNT",
  coalesce("PRE_61_sessions", 0)::DOUBLE AS "PRE_61_sessions", coalesce("PRE_61_PAGE_COUNT", 0)::DOUBLE AS "PRE_61_PAGE_COUNT", coalesce("PRE_61_VIEW_COUNT", 0)::DOUBLE AS "PRE_61_VIEW_COUNT", coalesce("PRE_61_ROW_COUNT", 0)::DOUBLE AS "PRE_61_ROW_COUNT",
  coalesce("PRE_92_sessions", 0)::DOUBLE AS "PRE_92_sessions", coalesce("PRE_92_PAGE_COUNT", 0)::DOUBLE AS "PRE_92_PAGE_COUNT", coalesce("PRE_92_VIEW_COUNT", 0)::DOUBLE AS "PRE_92_VIEW_COUNT", coalesce("PRE_92_ROW_COUNT", 0)::DOUBLE AS "PRE_92_ROW_COUNT",
  coalesce("PRE_182_sessions", 0)::DOUBLE AS "PRE_182_sessions", coalesce("PRE_182_PAGE_COUNT", 0)::DOUBLE AS "PRE_182_PAGE_COUNT", coalesce("PRE_182_VIEW_COUNT", 0)::DOUBLE AS "PRE_182_VIEW_COUNT", coalesce("PRE_182_ROW_COUNT", 0)::DOUBLE AS "PRE_182_ROW_COUNT",
  coalesce("PRE_365_sessions", 0)::DOUBLE AS "PRE_365_sessions", coalesce("PRE_365_PAGE_COUNT", 0)::DOUBLE AS "PRE_365_PAGE_COUNT", coalesce("PRE_365_VIEW_COUNT", 0)::DOUBLE AS "PRE_365_VIEW_COUNT", coalesce("PRE_365_ROW_COUNT", 0)::DOUBLE AS "PRE_365_ROW_COUNT"
FROM e LEFT JOIN t USING (event_id) LEFT JOIN n USING (event_id)
