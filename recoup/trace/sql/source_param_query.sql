-- uses: checkpoints
SELECT date AS install_date, app AS app_name, day, count(*) AS attribution_rows, sum(users)::BIGINT AS installs
FROM attribution
WHERE date >= DATE '2022-04-13' AND day IN (FROM checkpoints)
GROUP BY ALL
