-- uses: paid_attribution
WITH daily AS (
    SELECT app_name, platform, source, campaign, install_date,
           coalesce(sum(cost), 0)::DECIMAL(18, 4) AS cost, coalesce(sum(users), 0)::BIGINT AS installs
    FROM paid_attribution WHERE day = 0 AND install_date IS NOT NULL GROUP BY ALL
)
SELECT *, (sum(cost) OVER dates)::DECIMAL(18, 4) AS cost_to_date,
       CASE WHEN sum(installs) OVER week > 0 THEN (sum(cost) OVER week)::DOUBLE / sum(installs) OVER week END
           AS cost_per_install_7,
       CASE WHEN sum(installs) OVER month > 0 THEN (sum(cost) OVER month)::DOUBLE / sum(installs) OVER month END
           AS cost_per_install_28
FROM daily
WINDOW dates AS (PARTITION BY app_name, platform, source, campaign ORDER BY install_date),
       week AS (dates RANGE INTERVAL 6 DAYS PRECEDING),
       month AS (dates RANGE INTERVAL 27 DAYS PRECEDING)
