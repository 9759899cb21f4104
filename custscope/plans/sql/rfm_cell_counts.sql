-- Customers and spend per score cell.
{scored}
SELECT r_score, f_score, m_score, CAST(count(*) AS BIGINT) AS customers, CAST(sum(monetary) AS DOUBLE) AS total_monetary_6mo,
       any_value(rfm_segment) AS rfm_segment
FROM scored_tiers GROUP BY 1, 2, 3
