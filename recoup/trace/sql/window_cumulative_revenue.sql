-- uses: join_spine_revenue
SELECT *,
       (sum(revenue_on_day) OVER (PARTITION BY install_date, app_name, platform, tier ORDER BY day))::DECIMAL(18, 4)
           AS revenue_cumulative
FROM join_spine_revenue
