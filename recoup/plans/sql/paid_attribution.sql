-- uses: paid_series
SELECT date AS install_date, app AS app_name, platform, geo AS country_code, pid AS source, c AS campaign,
       day, users, cost, rev_app_open, rev_ads, rev_store, rev_purchase, rev_coins, revenue
FROM paid_series
