-- Distinct ids, customers and session rows behind all events of a type, per horizon.
WITH e AS (
  SELECT DISTINCT lower(regexp_replace(event_type, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g')) AS event_type, cid, eventdate
  FROM customer_events
), s AS (
  SELECT row_number() OVER () AS rid, * FROM customer_sessions
), q AS (
  SELECT event_type, rid, any_value(s.cid) AS cid, any_value(sessionids) AS sessionids, min(sessiondate - eventdate) AS off
  FROM e JOIN s ON e.cid = s.cid GROUP BY event_type, rid
), k AS (
  SELECT event_type, horizon_days FROM (SELECT DISTINCT event_type FROM e) CROSS JOIN (SELECT unnest([7, 28, 61, 92, 182, 365]) AS horizon_days)
), r AS (
  SELECT k.event_type, horizon_days, count(DISTINCT cid) AS customers, count(*) AS session_rows
  FROM q JOIN k ON q.event_type IS NOT DISTINCT FROM k.event_type AND off <= horizon_days GROUP BY ALL
), i AS (
  SELECT k.event_type, horizon_days, count(DISTINCT id) AS distinct_ids
  FROM (SELECT event_type, off, unnest(sessionids) AS id FROM q) q JOIN k ON q.event_type IS NOT DISTINCT FROM k.event_type AND off <= horizon_days
  GROUP BY ALL
)
SELECT k.event_type, k.horizon_days::INTEGER AS horizon_days, coalesce(distinct_ids, 0) AS distinct_ids,
  coalesce(customers, 0) AS customers, coalesce(session_rows, 0) AS session_rows
FROM k LEFT JOIN r ON k.event_type IS NOT DISTINCT FROM r.event_type AND k.horizon_days = r.horizon_days
  LEFT JOIN i ON k.event_type IS NOT DISTINCT FROM i.event_type AND k.horizon_days = i.horizon_days
