WITH carts AS (
    SELECT DISTINCT customer_id, CAST(event_timestamp AS DATE) AS day
    FROM product_events
    WHERE customer_id IS NOT NULL AND lower(trim(event_type, ' ')) = 'add_to_cart'
),
waits AS (
    SELECT c.customer_id, c.day, min(t.transaction_date) - c.day AS wait
    FROM carts c
    LEFT JOIN transactions t
        ON t.customer_id = c.customer_id AND t.amount > 0
        AND t.transaction_date BETWEEN c.day AND c.day + 7
    WHERE c.day <= (SELECT max(transaction_date) FROM transactions) - 7
    GROUP BY c.customer_id, c.day
)
SELECT
    CAST(date_trunc('month', day) AS DATE) AS month,
    count(*) AS cart_days,
    count(wait) AS converted_days,
    CAST((2000 * count(wait) + count(*)) // (2 * count(*)) AS DOUBLE) / 10 AS conversion_pct,
    avg(wait) AS avg_days_to_purchase
FROM waits
GROUP BY 1
