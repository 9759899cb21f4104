-- Customers per (segment as of 2025-06-30, segment now).
WITH before AS (
{scored as of DATE '2025-06-30'}
SELECT customer_id, rfm_segment FROM scored_tiers
), after AS (
{scored}
SELECT customer_id, rfm_segment FROM scored_tiers
)
SELECT b.rfm_segment AS from_segment, a.rfm_segment AS to_segment, CAST(count(*) AS BIGINT) AS customers
FROM before b JOIN after a ON a.customer_id = b.customer_id GROUP BY 1, 2
