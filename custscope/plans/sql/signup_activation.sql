-- New customers per signup month and channel who were active, filled a cart and bought within 30 days.
WITH timeline AS (
{unified_activity}
), hub AS (
    SELECT DISTINCT customer_id, signup_date AS first, signup_date + 30 AS last, acquisition_channel
    FROM crm_customers WHERE signup_date + 30 <= (SELECT max(activity_date) FROM timeline)
), judged AS (
    SELECT *,
           EXISTS (SELECT 1 FROM timeline t WHERE t.customer_id = h.customer_id AND t.activity_date BETWEEN h.first AND h.last) AS active,
           EXISTS (SELECT 1 FROM product_events e WHERE e.customer_id = h.customer_id AND lower(trim(e.event_type, ' ')) = 'add_to_cart'
                   AND CAST(e.event_timestamp AS DATE) BETWEEN h.first AND h.last) AS cart,
           EXISTS (SELECT 1 FROM transactions x WHERE x.customer_id = h.customer_id AND x.amount > 0
                   AND x.transaction_date BETWEEN h.first AND h.last) AS buy
    FROM hub h
), customers AS (
    SELECT customer_id, CAST(date_trunc('month', first) AS DATE) AS cohort_month, acquisition_channel,
           bool_or(active) AS active, bool_or(cart) AS cart, bool_or(buy) AS buy
    FROM judged GROUP BY ALL
)
SELECT cohort_month, acquisition_channel, count(*) AS customers, count(*) FILTER (WHERE active) AS active_customers,
       count(*) FILTER (WHERE cart) AS cart_customers, count(*) FILTER (WHERE buy) AS purchasing_customers,
       CAST((2000 * count(*) FILTER (WHERE buy) + count(*)) // (2 * count(*)) AS DOUBLE) / 10 AS purchase_pct
FROM customers GROUP BY ALL
