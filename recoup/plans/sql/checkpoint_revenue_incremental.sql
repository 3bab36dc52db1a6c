-- uses: paid_revenue, report_days
SELECT install_date, app_name, platform, tier, k.day,
       coalesce(sum(revenue) FILTER (r.day <= k.day), 0)::DECIMAL(18, 4) AS revenue_cumulative,
       count(*) FILTER (r.day <= k.day) AS revenue_rows
FROM report_days k, paid_revenue r LEFT JOIN country_tier USING (country_code)
WHERE r.day BETWEEN 0 AND 270
GROUP BY ALL
