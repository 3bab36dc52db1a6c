-- uses: mature_installs, checkpoints
WITH totals AS (
    SELECT app_name, platform, source, country_code, day, count(DISTINCT install_pk) AS installs,
           coalesce(sum(revenue) FILTER (date - install_date BETWEEN 0 AND day), 0)::DECIMAL(18, 4)
               AS revenue_cumulative,
           coalesce(sum(revenue) FILTER (date - install_date BETWEEN 0 AND 270), 0)::DECIMAL(18, 4)
               AS revenue_at_horizon
    FROM checkpoints, mature_installs LEFT JOIN user_revenue USING (install_pk)
    GROUP BY ALL
)
SELECT *, revenue_at_horizon::DOUBLE / nullif(revenue_cumulative, 0)::DOUBLE AS growth,
       revenue_cumulative::DOUBLE / installs AS revenue_per_install
FROM totals
WHERE installs > 50
