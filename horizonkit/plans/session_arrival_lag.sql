-- Session rows per number of days from session day to the calendar day of arrival.
SELECT CAST(CAST(ingested_at AS DATE) - (DATE '1970-01-01' + sessiondate) AS INTEGER) AS lag_days,
       count(*) AS rows
FROM customer_sessions
WHERE sessiondate IS NOT NULL
GROUP BY 1
