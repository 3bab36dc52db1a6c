-- uses: paid_revenue, paid_attribution
WITH grid AS (
    SELECT *, unnest([0, 7, 30, 90, 180]) AS day
    FROM (SELECT install_date, app_name, platform, source FROM paid_installs
          UNION SELECT install_date, app_name, platform, source FROM paid_attribution)
), counted AS (
    SELECT install_date, app_name, platform, source, count(*) AS installs FROM paid_installs GROUP BY ALL
), tracked AS (
    SELECT install_date, app_name, platform, source, g.day, sum(revenue) AS revenue
    FROM grid g JOIN paid_revenue r USING (install_date, app_name, platform, source)
    WHERE r.day BETWEEN 0 AND g.day GROUP BY ALL
), provided AS (
    SELECT install_date, app_name, platform, source, day, sum(users) AS installs, sum(revenue) AS revenue
    FROM paid_attribution GROUP BY ALL
)
SELECT install_date, app_name, platform, source, day,
       coalesce(counted.installs, 0) AS own_installs,
       coalesce(provided.installs, 0)::BIGINT AS provider_installs,
       coalesce(tracked.revenue, 0)::DECIMAL(18, 4) AS own_revenue,
       coalesce(provided.revenue, 0)::DECIMAL(18, 4) AS provider_revenue,
       CASE WHEN provided.revenue IS NULL THEN 'provider_missing'
            WHEN own_installs = 0 THEN 'own_missing'
            WHEN abs(own_installs - provider_installs) > 0.1 * greatest(own_installs, abs(provider_installs))
                THEN 'installs_differ'
            WHEN abs(own_revenue - provider_revenue) > 0.1 * greatest(abs(own_revenue), abs(provider_revenue))
                THEN 'revenue_differs'
            ELSE 'agree' END AS status
FROM grid
LEFT JOIN counted USING (install_date, app_name, platform, source)
LEFT JOIN tracked USING (install_date, app_name, platform, source, day)
LEFT JOIN provided USING (install_date, app_name, platform, source, day)
WHERE install_date + day < DATE '2022-10-15'
