-- uses: scored_days
SELECT install_date, app_name, platform, tier, source, campaign, campaign_type, network_group, cost, installs,
       predicted_cumulative_revenue AS predicted_revenue
FROM scored_days
WHERE day = 270 AND predicted_cumulative_revenue IS NOT NULL
