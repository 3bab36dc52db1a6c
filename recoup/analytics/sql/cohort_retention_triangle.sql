-- uses: paid_revenue
WITH observed AS (
    SELECT install_pk, date_trunc('week', install_date)::DATE AS install_week, app_name, platform,
           life_week::INT AS life_week
    FROM paid_installs, range(39) weeks(life_week)
    WHERE install_date + (7 * life_week + 6)::INT < DATE '2022-10-15'
)
SELECT install_week, app_name, platform, life_week, count(DISTINCT install_pk) AS installs,
       count(DISTINCT install_pk) FILTER (amount > 0) AS earners, earners / installs AS retention,
       coalesce(sum(amount), 0)::DECIMAL(18, 4) AS revenue
FROM observed
LEFT JOIN (SELECT install_pk, day // 7 AS life_week, revenue AS amount FROM paid_revenue WHERE day >= 0)
    USING (install_pk, life_week)
GROUP BY install_week, app_name, platform, life_week
