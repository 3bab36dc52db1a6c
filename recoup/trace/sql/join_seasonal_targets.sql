-- uses: campaign_cohorts, season_growth
SELECT * EXCLUDE (cohort, latest_day, latest_revenue)
FROM campaign_cohorts JOIN season_growth USING (season_week, app_name, platform, tier)
WHERE day < 270
