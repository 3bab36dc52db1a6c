-- uses: report_history_backfill
WITH paired AS (
    SELECT install_date, app_name, platform, tier, source, campaign, campaign_type, network_group, cost, installs,
           max(predicted_cumulative_revenue) FILTER (upload_date = DATE '2022-10-08') AS previous_forecast,
           max(predicted_cumulative_revenue) FILTER (upload_date = DATE '2022-10-15') AS current_forecast
    FROM report_history_backfill
    WHERE day = 270 AND upload_date >= DATE '2022-10-08'
    GROUP BY ALL
)
SELECT *,
       CASE WHEN previous_forecast IS NULL THEN 'new'
            WHEN current_forecast IS NULL THEN 'gone'
            WHEN (previous_forecast >= cost) = (current_forecast >= cost) THEN 'same_side'
            WHEN current_forecast >= cost THEN 'recovered'
            ELSE 'slipped' END AS movement
FROM paired
