-- Each event_id once with its five columns; copies of an event_id are identical.
SELECT DISTINCT * FROM customer_events
