-- uses: paid_attribution
SELECT install_date, app_name, platform, source, sum(cost)::DECIMAL(18, 4) AS cost
FROM paid_attribution
WHERE day = 0 AND install_date IS NOT NULL
GROUP BY ALL
HAVING sum(cost) > 0
