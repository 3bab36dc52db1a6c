-- uses: scored_days
SELECT install_date, app_name, platform, tier, source, campaign, campaign_type, network_group, cost, installs,
       season_week,
       max(actual_cumulative_revenue) FILTER (day = 1) AS day_1,
       max(actual_cumulative_revenue) FILTER (day = 3) AS day_3,
       max(actual_cumulative_revenue) FILTER (day = 7) AS day_7,
       max(actual_cumulative_revenue) FILTER (day = 14) AS day_14,
       max(actual_cumulative_revenue) FILTER (day = 30) AS day_30,
       max(actual_cumulative_revenue) FILTER (day = 60) AS day_60,
       max(actual_cumulative_revenue) FILTER (day = 90) AS day_90,
       max(actual_cumulative_revenue) FILTER (day = 120) AS day_120,
       max(actual_cumulative_revenue) FILTER (day = 150) AS day_150,
       max(actual_cumulative_revenue) FILTER (day = 180) AS day_180,
       max(predicted_cumulative_revenue) FILTER (day = 1) AS day_1_predicted_cumulative_revenue,
       max(predicted_cumulative_revenue) FILTER (day = 3) AS day_3_predicted_cumulative_revenue,
       max(predicted_cumulative_revenue) FILTER (day = 7) AS day_7_predicted_cumulative_revenue,
       max(predicted_cumulative_revenue) FILTER (day = 14) AS day_14_predicted_cumulative_revenue,
       max(predicted_cumulative_revenue) FILTER (day = 30) AS day_30_predicted_cumulative_revenue,
       max(predicted_cumulative_revenue) FILTER (day = 60) AS day_60_predicted_cumulative_revenue,
       max(predicted_cumulative_revenue) FILTER (day = 90) AS day_90_predicted_cumulative_revenue,
       max(predicted_cumulative_revenue) FILTER (day = 120) AS day_120_predicted_cumulative_revenue,
       max(predicted_cumulative_revenue) FILTER (day = 150) AS day_150_predicted_cumulative_revenue,
       max(predicted_cumulative_revenue) FILTER (day = 180) AS day_180_predicted_cumulative_revenue,
       max(predicted_cumulative_revenue) FILTER (day = 270) AS day_270_predicted_cumulative_revenue,
       max(target_cumulative_revenue) FILTER (day = 1) AS day_1_target_cumulative_revenue,
       max(target_cumulative_revenue) FILTER (day = 3) AS day_3_target_cumulative_revenue,
       max(target_cumulative_revenue) FILTER (day = 7) AS day_7_target_cumulative_revenue,
       max(target_cumulative_revenue) FILTER (day = 14) AS day_14_target_cumulative_revenue,
       max(target_cumulative_revenue) FILTER (day = 30) AS day_30_target_cumulative_revenue,
       max(target_cumulative_revenue) FILTER (day = 60) AS day_60_target_cumulative_revenue,
       max(target_cumulative_revenue) FILTER (day = 90) AS day_90_target_cumulative_revenue,
       max(target_cumulative_revenue) FILTER (day = 120) AS day_120_target_cumulative_revenue,
       max(target_cumulative_revenue) FILTER (day = 150) AS day_150_target_cumulative_revenue,
       max(target_cumulative_revenue) FILTER (day = 180) AS day_180_target_cumulative_revenue,
       max(target_cumulative_revenue) FILTER (day = 270) AS day_270_target_cumulative_revenue
FROM scored_days
GROUP BY ALL
