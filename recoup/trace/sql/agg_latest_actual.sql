-- uses: campaign_cohorts
SELECT * EXCLUDE (cohort, season_week) FROM campaign_cohorts
