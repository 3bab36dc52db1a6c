-- uses: checkpoints
WITH listed AS (
    SELECT 0 AS day UNION ALL FROM checkpoints
), sums AS (
    SELECT date, app, platform, geo, pid, c, day, sum(coalesce(users, 0))::BIGINT AS users,
           sum(coalesce(cost, 0)) AS cost,
           sum(coalesce(rev_app_open, 0) + coalesce(rev_ads, 0) + coalesce(rev_store, 0)
               + coalesce(rev_purchase, 0) + coalesce(rev_coins, 0)) AS revenue
    FROM attribution WHERE date IS NOT NULL AND day IN (FROM listed) GROUP BY ALL
), steps AS (
    SELECT *, lag(users) OVER ages AS old_users, lag(cost) OVER ages AS old_cost, lag(revenue) OVER ages AS old_revenue
    FROM sums WINDOW ages AS (PARTITION BY date, app, platform, geo, pid, c ORDER BY day)
), findings(date, app, platform, geo, pid, c, day, problem, found_value, previous_value) AS (
    SELECT date, app, platform, geo, pid, c, day, 'revenue_fell', revenue, old_revenue
    FROM steps WHERE revenue < old_revenue
    UNION ALL
    SELECT date, app, platform, geo, pid, c, day, 'cost_changed', cost, old_cost FROM steps WHERE cost <> old_cost
    UNION ALL
    SELECT date, app, platform, geo, pid, c, day, 'users_changed', users, old_users FROM steps WHERE users <> old_users
    UNION ALL
    SELECT date, app, platform, geo, pid, c, day, 'negative_cost', cost, NULL FROM steps WHERE cost < 0
    UNION ALL
    SELECT *, 'missing_checkpoint', NULL, NULL
    FROM (SELECT date, app, platform, geo, pid, c, listed.day FROM sums, listed
          WHERE date + listed.day < DATE '2022-10-15'
          EXCEPT SELECT date, app, platform, geo, pid, c, day FROM sums)
)
SELECT * REPLACE (found_value::DECIMAL(18, 4) AS found_value, previous_value::DECIMAL(18, 4) AS previous_value)
FROM findings
