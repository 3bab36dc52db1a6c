-- uses: daily_cohort_curves, checkpoints
WITH weekly AS (
    SELECT install_week, app_name, platform, tier, day, sum(revenue_cumulative)::DOUBLE AS revenue
    FROM daily_cohort_curves
    WHERE app_name IN ('alpha', 'beta')
    GROUP BY ALL
)
SELECT install_week, app_name, platform, tier, k.day, h.revenue / nullif(k.revenue, 0) AS growth
FROM weekly k JOIN weekly h USING (install_week, app_name, platform, tier)
WHERE k.day IN (FROM checkpoints) AND h.day = 270
