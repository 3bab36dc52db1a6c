-- uses: curve_decay_diagnostics
SELECT install_week, platform, day, revenue_cumulative, increment, ratio
FROM young_weekly_curves LEFT JOIN curve_decay_diagnostics USING (install_week, platform, day)
