-- uses: numbered_actuals
SELECT install_date, app_name, platform, tier, source, campaign, campaign_type, network_group, cost, installs,
       cohort, season_week, day AS latest_day, revenue_cumulative::DOUBLE AS latest_revenue
FROM numbered_actuals
QUALIFY day = max(day) OVER (PARTITION BY cohort)
