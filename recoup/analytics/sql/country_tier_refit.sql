-- uses: paid_installs, paid_revenue
WITH countries AS (
    SELECT country_code, count(*) AS installs, coalesce(sum(earned), 0)::DECIMAL(18, 4) AS revenue,
           (revenue * 10000)::BIGINT / (installs * 10000) AS install_value,
           dense_rank() OVER (ORDER BY install_value DESC) AS place
    FROM paid_installs
    LEFT JOIN (
        SELECT install_pk, sum(revenue) AS earned FROM paid_revenue WHERE day BETWEEN 0 AND 270 GROUP BY ALL
    ) USING (install_pk)
    WHERE app_name IN ('alpha', 'beta') AND install_date BETWEEN DATE '2021-04-01' AND DATE '2022-01-17'
      AND country_code IS NOT NULL
    GROUP BY country_code HAVING count(*) > 50
), splits AS (
    SELECT DISTINCT one.place AS first_cut, other.place AS second_cut
    FROM countries one JOIN countries other ON one.place < other.place
    WHERE other.place < (SELECT max(place) FROM countries)
), gaps AS (
    SELECT first_cut, second_cut, installs,
           install_value - (sum(revenue) OVER tier)::DOUBLE / sum(installs) OVER tier AS gap
    FROM splits, countries
    WINDOW tier AS (PARTITION BY first_cut, second_cut, place > first_cut, place > second_cut)
), best AS (
    SELECT first_cut, second_cut FROM gaps GROUP BY first_cut, second_cut
    ORDER BY sum(installs * gap * gap), first_cut, second_cut LIMIT 1
)
SELECT country_code, installs, revenue, install_value,
       (SELECT min(tier) FROM country_tier t WHERE t.country_code = countries.country_code) AS listed_tier,
       'T' || (1 + (place > coalesce(first_cut, 1))::INT + (place > coalesce(second_cut, 2))::INT) AS proposed_tier
FROM countries LEFT JOIN best ON true
