WITH days AS (
    SELECT *, date - lag(date) OVER (PARTITION BY install_pk ORDER BY date) AS gap
    FROM (SELECT install_pk, date, sum(revenue) AS revenue
          FROM user_revenue WHERE install_pk IS NOT NULL AND date IS NOT NULL AND revenue > 0 GROUP BY ALL)
), spells AS (
    SELECT install_pk, spell, min(date) AS first_date, max(date) AS last_date, count(*) AS earning_days,
           sum(revenue)::DECIMAL(18, 4) AS revenue
    FROM (SELECT *, (1 + count(*) FILTER (gap > 7) OVER (PARTITION BY install_pk ORDER BY date))::INT AS spell
          FROM days)
    GROUP BY ALL
)
SELECT *, (first_date - lag(last_date) OVER (PARTITION BY install_pk ORDER BY spell))::INT AS days_away FROM spells
