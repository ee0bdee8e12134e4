-- Customer events with each event_id once; copies of an event_id are identical.
SELECT DISTINCT * FROM customer_events
