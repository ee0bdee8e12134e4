-- Sessions credited to the customer's next event, totalled per event.
WITH e AS (
  SELECT event_id, any_value(cid) AS cid, any_value(eventdate) AS eventdate FROM customer_events GROUP BY event_id
), s AS (
  SELECT row_number() OVER () AS rid, * FROM customer_sessions
), c AS (
  SELECT s.*, e.event_id FROM s JOIN e ON s.cid = e.cid AND e.eventdate >= s.sessiondate
  QUALIFY row_number() OVER (PARTITION BY rid ORDER BY e.eventdate, e.event_id) = 1
), i AS (
  SELECT event_id, count(DISTINCT id) AS distinct_ids FROM (SELECT event_id, unnest(sessionids) AS id FROM c) GROUP BY event_id
), t AS (
  SELECT event_id, count(*) AS session_rows, sum(pagecount) AS page_sum, sum(viewcount) AS view_sum, min(sessiondate) AS first_day
  FROM c GROUP BY event_id
)
SELECT event_id, cid, eventdate, coalesce(session_rows, 0) AS session_rows, coalesce(distinct_ids, 0) AS distinct_ids,
  coalesce(page_sum, 0)::BIGINT AS page_sum, coalesce(view_sum, 0)::BIGINT AS view_sum, first_day
FROM e LEFT JOIN t USING (event_id) LEFT JOIN i USING (event_id)
