-- uses: paid_revenue
WITH grid AS (
    SELECT *, unnest(range(271))::INT AS day
    FROM (SELECT install_date, app_name, platform, count(*) AS installs
          FROM paid_installs WHERE install_date >= DATE '2021-04-01' GROUP BY ALL)
), curves AS (
    SELECT *, install_date + day + 1 < DATE '2022-10-15' AS observed,
           sum(revenue) OVER (ages ROWS UNBOUNDED PRECEDING) AS today,
           sum(revenue) OVER (ages ROWS BETWEEN UNBOUNDED PRECEDING AND 1 FOLLOWING) AS tomorrow
    FROM grid
    LEFT JOIN (SELECT install_date, app_name, platform, day, sum(revenue) AS revenue FROM paid_revenue GROUP BY ALL)
        USING (install_date, app_name, platform, day)
    WINDOW ages AS (PARTITION BY install_date, app_name, platform ORDER BY day)
), steps AS (
    SELECT app_name, platform, day, coalesce(sum(installs) FILTER (observed), 0)::BIGINT AS observed_installs,
           CASE WHEN sum(today) FILTER (observed) > 0 AND sum(tomorrow) FILTER (observed) > 0
                THEN (sum(tomorrow) FILTER (observed))::DOUBLE / (sum(today) FILTER (observed))::DOUBLE END
               AS step_factor
    FROM curves WHERE day < 270 GROUP BY ALL
)
SELECT *, CASE WHEN count(step_factor) OVER rest = 270 - day THEN product(step_factor) OVER rest END AS growth
FROM steps
WINDOW rest AS (PARTITION BY app_name, platform ORDER BY day DESC)
