-- uses: young_completed_curves
SELECT install_week, platform, day, observed.revenue_cumulative, completed.revenue_cumulative AS completed_revenue
FROM young_weekly_curves observed JOIN young_completed_curves completed USING (install_week, platform, day)
