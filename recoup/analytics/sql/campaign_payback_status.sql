-- uses: campaign_latest_actuals, season_weeks, season_growth
SELECT a.*, season_week,
       latest_revenue::DOUBLE * growth AS predicted_revenue,
       CASE WHEN cost > 0 THEN cost::DOUBLE / nullif(growth, 0) END AS target_revenue,
       CASE WHEN cost <= 0 THEN 'no_cost'
            WHEN latest_revenue >= cost THEN 'paid_back'
            WHEN growth IS NULL THEN 'no_forecast'
            WHEN predicted_revenue >= cost THEN 'on_track'
            ELSE 'behind' END AS status
FROM campaign_latest_actuals a
JOIN season_weeks USING (install_date)
LEFT JOIN (SELECT *, day AS latest_day FROM season_growth) USING (season_week, app_name, platform, tier, latest_day)
