-- uses: campaign_checkpoint_actuals
SELECT *
FROM (SELECT * EXCLUDE (install_week), install_week FROM campaign_checkpoint_actuals)
PIVOT (max(revenue_cumulative) FOR day IN (
    1 AS day_1, 3 AS day_3, 7 AS day_7, 14 AS day_14, 30 AS day_30,
    60 AS day_60, 90 AS day_90, 120 AS day_120, 150 AS day_150, 180 AS day_180))
