-- Revenue per month split equally among the sources that a customer used in the 30 days up to a purchase.
WITH timeline AS (
{unified_activity}
), purchases AS (
    SELECT row_number() OVER () AS n, customer_id, transaction_date AS day,
           COALESCE(TRY_CAST(amount AS DECIMAL(38, 2)), 0) AS amount
    FROM transactions
), touched AS (
    SELECT DISTINCT p.n, t.source
    FROM purchases p JOIN timeline t ON t.customer_id = p.customer_id AND t.activity_date BETWEEN p.day - 30 AND p.day
    WHERE t.source <> 'transaction'
), shares AS (
    SELECT n, source, count(*) OVER (PARTITION BY n) AS parts FROM touched
)
SELECT CAST(date_trunc('month', day) AS DATE) AS month, COALESCE(source, 'none') AS touchpoint,
       count(*) AS purchases, sum(CAST(amount AS DOUBLE) / COALESCE(parts, 1)) AS revenue
FROM purchases LEFT JOIN shares USING (n)
GROUP BY ALL
