-- uses: paid_revenue
WITH lifetimes AS (
    SELECT install_pk, app_name, platform, source, max(day) AS day, max(date) < DATE '2022-10-01' AS has_ended
    FROM paid_revenue WHERE revenue > 0 AND date BETWEEN install_date AND DATE '2022-10-14' GROUP BY ALL
), steps AS (
    SELECT app_name, platform, source, day, at_risk,
           count(*) FILTER (has_ended) AS ended, count(*) FILTER (NOT has_ended) AS still_active
    FROM (SELECT *, count(*) OVER (PARTITION BY app_name, platform, source ORDER BY day DESC) AS at_risk FROM lifetimes)
    GROUP BY ALL
)
SELECT *, product(1 - ended / at_risk) OVER (PARTITION BY app_name, platform, source ORDER BY day) AS survival
FROM steps
