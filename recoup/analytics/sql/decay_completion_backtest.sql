-- uses: daily_cohort_curves
WITH RECURSIVE curves AS (
    SELECT install_week, app_name, platform, day, sum(revenue_cumulative)::DECIMAL(18, 4) AS actual_revenue
    FROM daily_cohort_curves WHERE app_name IN ('alpha', 'beta') GROUP BY ALL
), increments AS MATERIALIZED (
    SELECT *,
           CASE WHEN day <= 60 AND actual_revenue > lag(actual_revenue) OVER ages
                THEN actual_revenue - lag(actual_revenue) OVER ages END::DOUBLE AS increment
    FROM curves WINDOW ages AS (PARTITION BY install_week, app_name, platform ORDER BY day)
), overall AS (
    SELECT avg(curve_decay) AS decay
    FROM (SELECT install_week, app_name, platform, avg(t.increment / y.increment) AS curve_decay
          FROM increments t JOIN increments y USING (install_week, app_name, platform)
          WHERE t.day = y.day + 1 AND t.day >= 22 GROUP BY ALL)
), walk AS (
    SELECT install_week, app_name, platform, day, decay, actual_revenue, actual_revenue::DOUBLE AS completed_revenue,
           NULL::DOUBLE AS step
    FROM increments, overall WHERE day = 0
    UNION ALL
    SELECT i.install_week, i.app_name, i.platform, i.day, decay, i.actual_revenue,
           completed_revenue + coalesce(increment, step * decay), coalesce(increment, step * decay)
    FROM walk w
    JOIN increments i
      ON i.install_week = w.install_week AND i.app_name = w.app_name AND i.platform = w.platform AND i.day = w.day + 1
)
SELECT * EXCLUDE (step) FROM walk WHERE day IN (90, 120, 150, 180, 270)
