-- uses: network_cohort_cost, paid_revenue
WITH earned AS (
    SELECT *, sum(revenue) OVER (PARTITION BY install_date, app_name, platform, source ORDER BY day) AS so_far
    FROM paid_revenue WHERE date BETWEEN install_date AND DATE '2022-10-14'
), cohorts AS (
    SELECT install_date, app_name, platform, source, cost,
           coalesce(sum(revenue), 0)::DECIMAL(18, 4) AS revenue_to_date, min(day) FILTER (so_far >= cost) AS payback_day
    FROM network_cohort_cost LEFT JOIN earned USING (install_date, app_name, platform, source)
    GROUP BY ALL
)
SELECT *,
       CASE WHEN payback_day <= 270 THEN true WHEN install_date + 270 < DATE '2022-10-15' THEN false END
           AS paid_by_horizon
FROM cohorts
