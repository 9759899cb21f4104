-- Mean remaining lifetime per segment held a year before the latest activity, follow-up over churned customers.
WITH past AS (
{scored active as of (SELECT CAST(date_trunc('month', max(activity_date)) - INTERVAL 12 MONTH AS DATE) + CAST(day(max(activity_date)) - 1 AS INTEGER) FROM timeline)}
SELECT customer_id, rfm_segment, recency_days, t AS a FROM scored_tiers, ref
), now AS (
{scored}
SELECT customer_id, rfm_segment, recency_days, monetary, t FROM scored_tiers, ref
), life AS (
    SELECT p.rfm_segment, n.recency_days > 90 AS churned,
           CASE WHEN n.recency_days > 90 THEN t - n.recency_days::INTEGER + 91 ELSE t END - a AS days
    FROM past p JOIN now n USING (customer_id) WHERE p.recency_days <= 90
), fitted AS (
    SELECT s.rfm_segment, s.months, count(l.rfm_segment) AS observed, count(*) FILTER (WHERE churned) AS churned,
           COALESCE(sum(days), 0) * 12 / 365 AS follow_up
    FROM (VALUES ('Champion', 24), ('Loyal', 12), ('At Risk (was active)', 4), ('Lost', 1), ('Developing', 6)) s(rfm_segment, months)
    LEFT JOIN life l ON l.rfm_segment = s.rfm_segment
    GROUP BY ALL
), spend AS (
    SELECT rfm_segment, CAST(sum(monetary) AS DOUBLE) AS spend FROM now GROUP BY rfm_segment
)
SELECT f.rfm_segment, observed AS observed_customers, churned AS churned_customers, follow_up AS follow_up_months,
       follow_up / nullif(churned, 0) AS fitted_horizon, months AS assumed_horizon,
       COALESCE(spend, 0) * months / 6 AS assumed_ltv, COALESCE(spend, 0) * (follow_up / nullif(churned, 0)) / 6 AS fitted_ltv
FROM fitted f LEFT JOIN spend s ON s.rfm_segment = f.rfm_segment
