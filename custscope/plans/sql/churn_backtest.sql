-- Customers per month end and churn tier, and how many had no activity in the 90 days after it.
WITH history AS (
{churn_tier_history}
), timeline AS (
{unified_activity}
), judged AS (
    SELECT h.as_of_date, h.churn_risk_tier,
           NOT EXISTS (SELECT 1 FROM timeline x WHERE x.customer_id = h.customer_id
                       AND x.activity_date > h.as_of_date AND x.activity_date <= h.as_of_date + 90) AS lost
    FROM history h
    WHERE h.recency_days IS NOT NULL AND h.as_of_date + 90 <= (SELECT max(activity_date) FROM timeline)
), tiers AS (
    SELECT as_of_date, churn_risk_tier, count(*) AS customers, count(*) FILTER (WHERE lost) AS lost_customers
    FROM judged GROUP BY ALL
), months AS (
    SELECT as_of_date, avg(CAST(lost AS INTEGER)) AS share FROM judged GROUP BY ALL
)
SELECT as_of_date, churn_risk_tier, customers, lost_customers,
       CAST((2000 * lost_customers + customers) // (2 * customers) AS DOUBLE) / 10 AS lost_pct,
       lost_customers / customers / nullif(share, 0) AS lift
FROM tiers JOIN months USING (as_of_date)
