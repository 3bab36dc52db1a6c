-- uses: mature_installs, cohort_install_counts, checkpoints
WITH valued AS (
    SELECT date_trunc('week', install_date)::DATE AS install_week, app_name, platform, tier, day, install_pk,
           coalesce(sum(revenue) FILTER (date - install_date BETWEEN 0 AND day), 0) AS early,
           coalesce(sum(revenue) FILTER (date - install_date BETWEEN 0 AND 270), 0) AS late, listing
    FROM checkpoints, mature_installs
    JOIN (SELECT *, row_number() OVER () AS listing FROM country_tier) USING (country_code)
    JOIN cohort_install_counts USING (install_date, app_name, platform, tier)
    JOIN user_revenue USING (install_pk)
    WHERE installs > 50
    GROUP BY ALL
), ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY install_week, app_name, platform, tier, day
                              ORDER BY late DESC, install_pk DESC) = 1 AS is_top
    FROM valued
)
SELECT install_week, app_name, platform, tier, day, max(install_pk) FILTER (is_top) AS top_install,
       sum(late)::DOUBLE / nullif(sum(early), 0)::DOUBLE AS growth,
       (sum(late) FILTER (NOT is_top))::DOUBLE / nullif(sum(early) FILTER (NOT is_top), 0)::DOUBLE AS growth_without_top
FROM ranked
GROUP BY ALL
HAVING max(late) > 0
