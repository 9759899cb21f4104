-- Activity rows per month and the segment that the customer's record held on that day.
WITH timeline AS (
    SELECT customer_id, transaction_date AS activity_date FROM transactions
    UNION ALL SELECT customer_id, CAST(event_timestamp AS DATE) FROM product_events
    UNION ALL SELECT customer_id, session_date FROM web_sessions
    UNION ALL SELECT customer_id, engagement_date FROM social_engagement
    UNION ALL SELECT customer_id, interaction_date FROM support_interactions
), history AS (
    {hub_history}
)
SELECT CAST(date_trunc('month', t.activity_date) AS DATE) AS month, h.segment, CAST(count(*) AS BIGINT) AS n_rows
FROM timeline t
LEFT JOIN history h ON h.customer_id = t.customer_id
    AND (h.valid_from IS NULL OR h.valid_from <= t.activity_date) AND (h.valid_to IS NULL OR t.activity_date < h.valid_to)
GROUP BY ALL
