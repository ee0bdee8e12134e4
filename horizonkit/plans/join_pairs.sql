-- Every customer event row with every session row of the same customer; events without sessions once, padded with nulls.
SELECT e.cid, e.eventdate, s.cid AS cid2, s.sessiondate, s.sessionids, s.pagecount, s.viewcount
FROM customer_events e
LEFT JOIN customer_sessions s ON e.cid = s.cid
