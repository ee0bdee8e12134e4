-- Longest run of consecutive days with sessions in the days up to each event.
WITH e AS (
  SELECT event_id, any_value(cid) AS cid, any_value(eventdate) AS eventdate FROM customer_events GROUP BY event_id
), d AS (
  SELECT DISTINCT event_id, r, sessiondate
  FROM e CROSS JOIN (SELECT unnest([7, 28, 61, 92, 182, 365]) AS r)
  JOIN customer_sessions s ON s.cid = e.cid AND s.sessiondate BETWEEN e.eventdate - r AND e.eventdate
), g AS (
  SELECT event_id, r, sessiondate - row_number() OVER (PARTITION BY event_id, r ORDER BY sessiondate) AS run FROM d
), l AS (
  SELECT event_id, r, max(days) AS days FROM (SELECT event_id, r, run, count(*) AS days FROM g GROUP BY ALL) GROUP BY ALL
)
SELECT e.event_id, e.cid, e.eventdate,
  coalesce(max(days) FILTER (WHERE r = 7), 0)::DOUBLE AS "PRE_7_LONGEST_STREAK",
  coalesce(max(days) FILTER (WHERE r = 28), 0)::DOUBLE AS "PRE_28_LONGEST_STREAK",
  coalesce(max(days) FILTER (WHERE r = 61), 0)::DOUBLE AS "PRE_61_LONGEST_STREAK",
  coalesce(max(days) FILTER (WHERE r = 92), 0)::DOUBLE AS "PRE_92_LONGEST_STREAK",
  coalesce(max(days) FILTER (WHERE r = 182), 0)::DOUBLE AS "PRE_182_LONGEST_STREAK",
  coalesce(max(days) FILTER (WHERE r = 365), 0)::DOUBLE AS "PRE_365_LONGEST_STREAK"
FROM e LEFT JOIN l USING (event_id) GROUP BY ALL
