-- Event-session pairs of one customer with the session at most 5 days after the event, no lower bound.
SELECT e.cid, e.eventdate, s.sessiondate, s.sessiondate - e.eventdate AS "offset",
       s.sessionids, s.pagecount, s.viewcount
FROM customer_events e
JOIN customer_sessions s ON e.cid = s.cid
WHERE e.eventdate IS NOT NULL AND s.sessiondate IS NOT NULL AND s.sessiondate - e.eventdate <= 5
