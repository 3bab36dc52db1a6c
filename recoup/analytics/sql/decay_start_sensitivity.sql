-- uses: curve_decay_diagnostics, checkpoints
WITH RECURSIVE decays AS (
    SELECT decay_start, avg(curve_decay) AS decay
    FROM (SELECT decay_start, install_week, platform, avg(ratio) FILTER (day >= decay_start + 2) AS curve_decay
          FROM curve_decay_diagnostics, (SELECT unnest([0, 10, 20, 30, 40]) AS decay_start)
          GROUP BY decay_start, install_week, platform)
    GROUP BY ALL
), walk AS (
    SELECT decay_start, decay, install_week, platform, day, NULL::DOUBLE AS step, revenue_cumulative::DOUBLE AS revenue
    FROM young_weekly_curves, decays WHERE day = 0
    UNION ALL
    SELECT decay_start, decay, w.install_week, w.platform, d.day, coalesce(increment::DOUBLE, step * decay),
           revenue + coalesce(increment::DOUBLE, step * decay)
    FROM walk w
    JOIN curve_decay_diagnostics d ON d.install_week = w.install_week AND d.platform = w.platform AND d.day = w.day + 1
)
SELECT decay_start, platform, k.day, k.decay, avg(h.revenue / nullif(k.revenue, 0)) AS growth
FROM walk k JOIN walk h USING (decay_start, install_week, platform)
WHERE k.day IN (FROM checkpoints) AND h.day = 270
GROUP BY ALL
