-- Customers, LTV and spend per segment.
{scored}
SELECT rfm_segment, CAST(count(*) AS BIGINT) AS customers, sum(estimated_ltv_inr) AS total_ltv,
       max(estimated_ltv_inr) AS max_ltv, CAST(sum(monetary) AS DOUBLE) AS total_monetary_6mo
FROM scored_tiers GROUP BY rfm_segment
