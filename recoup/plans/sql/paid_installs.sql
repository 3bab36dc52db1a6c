SELECT *
FROM installs
WHERE app_name IN ('alpha', 'beta', 'gamma') AND platform IN ('ios', 'android') AND source <> 'Organic'
