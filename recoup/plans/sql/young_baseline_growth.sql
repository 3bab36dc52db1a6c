-- uses: young_completed_curves, checkpoints
SELECT install_week, platform, k.day, k.app_name, k.revenue_cumulative,
       h.revenue_cumulative AS revenue_at_horizon,
       h.revenue_cumulative / nullif(k.revenue_cumulative, 0) AS growth
FROM young_completed_curves k JOIN young_completed_curves h USING (install_week, platform)
WHERE k.day IN (FROM checkpoints) AND h.day = 270
