-- Customers moving between tiers from one month end to the next.
WITH history AS (
{churn_tier_history}
)
SELECT cur.as_of_date, prev.churn_risk_tier AS from_tier, cur.churn_risk_tier AS to_tier, CAST(count(*) AS BIGINT) AS customers
FROM history cur JOIN history prev ON prev.customer_id = cur.customer_id AND prev.as_of_date = last_day(CAST(cur.as_of_date - INTERVAL 1 MONTH AS DATE))
GROUP BY 1, 2, 3
