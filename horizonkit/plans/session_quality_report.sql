-- Session rows breaking each data rule (span 18628 to 19722), 0 where none.
WITH s AS (SELECT * FROM customer_sessions)
SELECT 'null_cid' AS rule, count(*) FILTER (WHERE cid IS NULL) AS rows FROM s
UNION ALL SELECT 'null_sessiondate', count(*) FILTER (WHERE sessiondate IS NULL) FROM s
UNION ALL SELECT 'date_outside_span', count(*) FILTER (WHERE sessiondate < 18628 OR sessiondate > 19722) FROM s
UNION ALL SELECT 'null_sessionids', count(*) FILTER (WHERE sessionids IS NULL) FROM s
UNION ALL SELECT 'empty_sessionids', count(*) FILTER (WHERE len(sessionids) = 0) FROM s
UNION ALL SELECT 'null_id_element', count(*) FILTER (WHERE list_count(sessionids) < len(sessionids)) FROM s
UNION ALL SELECT 'null_pagecount', count(*) FILTER (WHERE pagecount IS NULL) FROM s
UNION ALL SELECT 'null_viewcount', count(*) FILTER (WHERE viewcount IS NULL) FROM s
UNION ALL SELECT 'negative_count', count(*) FILTER (WHERE pagecount < 0 OR viewcount < 0) FROM s
UNION ALL SELECT 'repeated_row', CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM s)) AS BIGINT) FROM s
