-- uses: campaign_payback_status
SELECT level::INT AS level, if(level >= 1, app_name, NULL) AS app_name, if(level >= 2, platform, NULL) AS platform,
       if(level >= 3, tier, NULL) AS tier, if(level >= 4, source, NULL) AS source,
       count(*) AS buys, sum(cost)::DECIMAL(18, 4) AS cost, sum(latest_revenue)::DECIMAL(18, 4) AS latest_revenue,
       sum(predicted_revenue) AS predicted_revenue,
       sum(if(status = 'behind', cost, 0))::DECIMAL(18, 4) AS cost_at_risk,
       CASE WHEN sum(cost) > 0 THEN sum(predicted_revenue) / sum(cost)::DOUBLE END AS predicted_return
FROM campaign_payback_status, range(5) levels(level)
WHERE predicted_revenue IS NOT NULL
GROUP BY ALL
