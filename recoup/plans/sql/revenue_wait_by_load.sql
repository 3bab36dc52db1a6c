WITH loads(number, name, ends) AS (
    VALUES (1, 'before-2022-09', TIMESTAMPTZ '2022-09-01 00:00:00+00'),
           (2, '2022-09', TIMESTAMPTZ '2022-10-01 00:00:00+00'),
           (3, 'from-2022-10', TIMESTAMPTZ 'infinity')
), delivered AS (
    SELECT install_pk, min(number) AS install_load
    FROM installs LEFT JOIN install_arrivals USING (install_pk) JOIN loads ON coalesce(loaded_at < ends, true)
    GROUP BY ALL
), arrived AS (
    SELECT *, (SELECT min(number) FROM loads WHERE loaded_at < ends) AS revenue_load
    FROM user_revenue WHERE install_pk IS NOT NULL AND date IS NOT NULL
)
SELECT own.name AS arrived_in, later.name AS matched_in, count(*) AS revenue_rows,
       coalesce(sum(revenue), 0)::DECIMAL(18, 4) AS revenue
FROM arrived LEFT JOIN delivered USING (install_pk)
JOIN loads own ON own.number = revenue_load
LEFT JOIN loads later ON later.number = if(install_load < revenue_load, revenue_load, install_load)
GROUP BY ALL
