SELECT *,
       coalesce(rev_app_open, 0) + coalesce(rev_ads, 0) + coalesce(rev_store, 0)
           + coalesce(rev_purchase, 0) + coalesce(rev_coins, 0) AS revenue
FROM attribution
WHERE app IN ('alpha', 'beta', 'gamma') AND platform IN ('ios', 'android') AND pid <> 'Organic'
