-- uses: campaign_cohorts, season_growth
SELECT c.* EXCLUDE (cohort, latest_day, latest_revenue), g.day,
       a.revenue_cumulative::DOUBLE AS actual_cumulative_revenue,
       CASE WHEN g.day > latest_day THEN latest_revenue * m.growth / nullif(g.growth, 0)
            WHEN c.cost > 0 THEN a.revenue_cumulative::DOUBLE END AS predicted_cumulative_revenue,
       CASE WHEN g.day = 270 THEN c.cost::DOUBLE
            WHEN c.cost > 0 THEN c.cost::DOUBLE / nullif(g.growth, 0) END AS target_cumulative_revenue,
       m.growth IS NOT NULL AS has_forecast
FROM campaign_cohorts c
JOIN season_growth g USING (season_week, app_name, platform, tier)
JOIN season_growth m USING (season_week, app_name, platform, tier)
LEFT JOIN numbered_actuals a ON a.cohort = c.cohort AND a.day = g.day
WHERE m.day = latest_day
