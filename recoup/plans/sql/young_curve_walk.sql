-- uses: young_weekly_curves, curve_decay_diagnostics
WITH RECURSIVE walk AS (
    SELECT install_week, platform, day, app_name, installs,
           NULL::DOUBLE AS step, revenue_cumulative::DOUBLE AS revenue_cumulative
    FROM young_weekly_curves WHERE day = 0
    UNION ALL
    SELECT w.install_week, w.platform, d.day, w.app_name, w.installs,
           coalesce(d.increment::DOUBLE, w.step * d.overall_decay),
           w.revenue_cumulative + coalesce(d.increment::DOUBLE, w.step * d.overall_decay)
    FROM walk w
    JOIN curve_decay_diagnostics d ON d.install_week = w.install_week AND d.platform = w.platform AND d.day = w.day + 1
)
SELECT * FROM walk
