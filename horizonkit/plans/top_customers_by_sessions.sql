-- The 20 customers with the most session rows, ties by smaller customer id.
SELECT CAST(row_number() OVER (ORDER BY session_rows DESC, cid) AS INTEGER) AS rank, cid, session_rows
FROM (SELECT cid, count(*) AS session_rows FROM customer_sessions WHERE cid IS NOT NULL GROUP BY cid)
QUALIFY row_number() OVER (ORDER BY session_rows DESC, cid) <= 20
