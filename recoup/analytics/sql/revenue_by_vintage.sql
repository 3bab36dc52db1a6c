WITH sums AS (
    SELECT date_trunc('month', date)::DATE AS revenue_month, app_name,
           CASE WHEN i.install_pk IS NULL THEN 'no_install'
                WHEN source IS NULL THEN 'unknown'
                WHEN source = 'Organic' THEN 'organic'
                ELSE 'paid' END AS channel,
           date_trunc('month', install_date)::DATE AS install_month,
           count(*) AS revenue_rows, coalesce(sum(revenue), 0)::DECIMAL(18, 4) AS revenue
    FROM user_revenue r LEFT JOIN installs i ON r.install_pk = i.install_pk
    GROUP BY ALL
)
SELECT *, revenue::DOUBLE / nullif(sum(revenue) OVER (PARTITION BY revenue_month, app_name), 0)::DOUBLE AS month_share
FROM sums
