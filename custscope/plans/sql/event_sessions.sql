-- Runs of a customer's events with at most 30 minutes between them.
WITH delivered AS (
    SELECT DISTINCT customer_id, event_id, event_timestamp FROM product_events WHERE customer_id IS NOT NULL
), opened AS (
    SELECT customer_id, event_timestamp AS moment,
           COALESCE(event_timestamp > lag(event_timestamp) OVER w + INTERVAL 30 MINUTE, TRUE) AS opens
    FROM delivered WINDOW w AS (PARTITION BY customer_id ORDER BY event_timestamp, event_id)
), numbered AS (
    SELECT customer_id, moment, sum(CAST(opens AS INTEGER)) OVER (PARTITION BY customer_id ORDER BY moment) AS number FROM opened
)
SELECT customer_id, min(moment) AS session_start, max(moment) AS session_end, count(*) AS n_events
FROM numbered GROUP BY customer_id, number
