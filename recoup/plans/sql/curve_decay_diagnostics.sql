-- uses: young_weekly_curves
WITH increments AS (
    SELECT t.install_week, t.platform, t.day,
           CASE WHEN t.revenue_cumulative > y.revenue_cumulative
                THEN t.revenue_cumulative - y.revenue_cumulative END::DECIMAL(18, 4) AS increment
    FROM young_weekly_curves t
    JOIN young_weekly_curves y ON t.install_week = y.install_week AND t.platform = y.platform AND t.day = y.day + 1
), ratios AS (
    SELECT t.*, t.increment::DOUBLE / y.increment::DOUBLE AS ratio
    FROM increments t
    LEFT JOIN increments y ON t.install_week = y.install_week AND t.platform = y.platform AND t.day = y.day + 1
), decays AS (
    SELECT install_week, platform, count(ratio) AS ratios_used, avg(ratio) AS curve_decay
    FROM ratios WHERE day >= 22 GROUP BY ALL
)
SELECT *, (SELECT avg(curve_decay) FROM decays) AS overall_decay
FROM ratios JOIN decays USING (install_week, platform)
