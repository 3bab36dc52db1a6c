-- uses: paid_installs
WITH placed AS (
    SELECT *, row_number() OVER (app ORDER BY value) AS i, count(*) OVER app AS n
    FROM (SELECT install_pk, app_name, platform, greatest(coalesce(sum(revenue), 0), 0) AS value
          FROM paid_installs LEFT JOIN user_revenue USING (install_pk) GROUP BY ALL)
    WINDOW app AS (PARTITION BY app_name, platform)
)
SELECT app_name, platform, n AS installs, sum(value)::DECIMAL(18, 4) AS revenue,
       max(value)::DOUBLE / nullif(revenue, 0)::DOUBLE AS top_install_share,
       (sum(value) FILTER (i > n - ceil(n / 100)))::DOUBLE / nullif(revenue, 0)::DOUBLE AS top_1_share,
       (sum(value) FILTER (i > n - ceil(n / 10)))::DOUBLE / nullif(revenue, 0)::DOUBLE AS top_10_share,
       sum((2 * i - n - 1) * value)::DOUBLE / nullif(n * revenue, 0)::DOUBLE AS gini
FROM placed
GROUP BY app_name, platform, n
