-- uses: paid_revenue, paid_attribution, season_weeks, report_days
WITH RECURSIVE runs AS (
    SELECT unnest([DATE '2022-10-01', DATE '2022-10-08', DATE '2022-10-15']) AS run
), sizes AS (
    SELECT run, install_date, app_name, platform, tier
    FROM runs, paid_attribution JOIN country_tier USING (country_code)
    WHERE day = 0 AND install_date >= DATE '2021-04-01' AND install_date < run
    GROUP BY ALL HAVING sum(users) > 50
), history AS (
    SELECT run, install_date, date_trunc('week', install_date)::DATE AS week, app_name, platform, tier, day,
           coalesce(sum(revenue), 0) AS revenue
    FROM paid_revenue JOIN country_tier USING (country_code) JOIN sizes USING (install_date, app_name, platform, tier)
    WHERE make_timestamp(epoch_us(loaded_at))::DATE <= run
    GROUP BY ALL
), mature AS (
    SELECT run, week, app_name, platform, tier, k.day,
           sum(if(h.day BETWEEN 0 AND 270, revenue, 0))::DOUBLE
               / nullif(sum(if(h.day BETWEEN 0 AND k.day, revenue, 0)), 0)::DOUBLE AS growth
    FROM history h, checkpoints k
    WHERE app_name IN ('alpha', 'beta') AND install_date < run - 270
    GROUP BY ALL
), curves AS (
    SELECT run, week, platform, grid.day::INT AS day,
           sum(if(h.day BETWEEN 0 AND grid.day AND install_date + grid.day::INT < run, revenue, 0)) AS revenue
    FROM history h, range(271) grid(day)
    WHERE app_name = 'gamma' AND install_date > run - 274 AND week BETWEEN DATE '2022-08-01' AND DATE '2022-08-31'
    GROUP BY ALL
), increments AS MATERIALIZED (
    SELECT *,
           nullif(greatest(revenue - lag(revenue) OVER (PARTITION BY run, week, platform ORDER BY day), 0), 0)::DOUBLE
               AS increment
    FROM curves
), decays AS MATERIALIZED (
    SELECT run, avg(curve_decay) AS decay
    FROM (SELECT run, week, platform, avg(t.increment / y.increment) AS curve_decay
          FROM increments t JOIN increments y USING (run, week, platform)
          WHERE t.day = y.day + 1 AND t.day >= 22 GROUP BY ALL)
    GROUP BY ALL
), completed AS (
    SELECT run, week, platform, day, decay, NULL::DOUBLE AS step, revenue::DOUBLE AS revenue
    FROM increments JOIN decays USING (run) WHERE day = 0
    UNION ALL
    SELECT c.run, c.week, c.platform, i.day, decay, coalesce(increment, step * decay),
           c.revenue + coalesce(increment, step * decay)
    FROM completed c
    JOIN increments i ON i.run = c.run AND i.week = c.week AND i.platform = c.platform AND i.day = c.day + 1
), own_growth AS (
    SELECT run, platform, k.day, avg(h.revenue / nullif(k.revenue, 0)) AS own_growth
    FROM completed k JOIN completed h USING (run, week, platform) WHERE h.day = 270 GROUP BY ALL
), baselines AS (
    SELECT run, platform, tier, day, avg(growth) AS baseline
    FROM mature WHERE week BETWEEN DATE '2021-08-01' AND DATE '2021-08-31' GROUP BY ALL
), targets AS (
    SELECT * FROM mature
    UNION ALL
    SELECT run, week, 'gamma', platform, tier, day, avg(growth / nullif(baseline, 0)) * max(own_growth)
    FROM mature LEFT JOIN baselines USING (run, platform, tier, day) LEFT JOIN own_growth USING (run, platform, day)
    GROUP BY run, week, platform, tier, day
), growth AS (
    SELECT run, week AS season_week, app_name, platform, tier, map(list(day), list(growth)) AS g
    FROM targets GROUP BY ALL
), actuals AS (
    SELECT run, install_date, app_name, platform, tier, source, campaign, t.campaign_type, n.network_group, day,
           sum(coalesce(cost, 0))::DECIMAL(18, 4) AS cost, sum(users)::BIGINT AS installs,
           sum(revenue)::DOUBLE AS revenue
    FROM runs, paid_attribution
    LEFT JOIN country_tier USING (country_code)
    LEFT JOIN campaign_type t USING (campaign, source)
    LEFT JOIN network_groups n USING (campaign, source)
    WHERE install_date >= run - 185 AND install_date + day < run AND day IN (FROM checkpoints)
    GROUP BY ALL
), cohorts AS (
    SELECT * EXCLUDE (day, revenue), map(list(day), list(revenue)) AS a, max(day) AS m FROM actuals GROUP BY ALL
)
SELECT run AS upload_date, install_date, app_name, platform, tier, source, campaign, campaign_type, network_group,
       cost, installs, day,
       a[day] AS actual_cumulative_revenue,
       CASE WHEN day = 270 THEN a[m] * g[m]
            WHEN day > m THEN a[m] * g[m] / nullif(g[day], 0)
            WHEN cost > 0 THEN a[day] END AS predicted_cumulative_revenue,
       CASE WHEN day = 270 THEN cost::DOUBLE
            WHEN cost > 0 THEN cost::DOUBLE / nullif(g[day], 0) END AS target_cumulative_revenue
FROM report_days, cohorts JOIN season_weeks USING (install_date)
JOIN growth USING (run, season_week, app_name, platform, tier)
WHERE g[m] IS NOT NULL
