-- uses: paid_series
SELECT * EXCLUDE (users, cost) REPLACE (revenue::DECIMAL(22, 4) AS revenue) FROM paid_series
