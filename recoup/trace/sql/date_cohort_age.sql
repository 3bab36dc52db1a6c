-- uses: paid_revenue
SELECT app_name, day, count(*) AS revenue_rows, coalesce(sum(revenue), 0)::DECIMAL(18, 4) AS revenue
FROM paid_revenue
GROUP BY ALL
