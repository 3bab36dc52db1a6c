-- uses: campaign_cohorts, season_growth
SELECT c.* EXCLUDE (cohort, latest_revenue),
       CASE WHEN c.tier IS NULL THEN 'no_tier' WHEN g.day IS NULL THEN 'no_season_week' ELSE 'no_growth' END AS reason
FROM campaign_cohorts c
LEFT JOIN (SELECT *, day AS latest_day FROM season_growth) g USING (season_week, app_name, platform, tier, latest_day)
WHERE g.growth IS NULL
