-- uses: campaign_payback_status
WITH campaigns AS (
    SELECT app_name, platform, source, campaign, sum(cost)::DECIMAL(18, 4) AS cost,
           sum(predicted_revenue) AS predicted_revenue
    FROM campaign_payback_status WHERE cost > 0 AND predicted_revenue IS NOT NULL GROUP BY ALL
), placed AS (
    SELECT *, 'best' AS side,
           row_number() OVER (PARTITION BY app_name, platform
                              ORDER BY predicted_revenue - cost DESC, source, campaign NULLS LAST) AS place
    FROM campaigns
    UNION ALL
    SELECT *, 'worst',
           row_number() OVER (PARTITION BY app_name, platform
                              ORDER BY predicted_revenue - cost, source, campaign NULLS LAST)
    FROM campaigns
)
SELECT app_name, platform, side, place::INT AS place, source, campaign, cost, predicted_revenue
FROM placed
WHERE place <= 10
