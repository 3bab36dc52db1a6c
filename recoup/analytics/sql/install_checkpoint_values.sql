-- uses: paid_revenue
SELECT i.install_pk, i.install_date, i.app_name, i.platform, i.source,
       if(age > 1, coalesce(sum(revenue) FILTER (day <= 1), 0), NULL)::DECIMAL(18, 4) AS revenue_1,
       if(age > 7, coalesce(sum(revenue) FILTER (day <= 7), 0), NULL)::DECIMAL(18, 4) AS revenue_7,
       if(age > 30, coalesce(sum(revenue) FILTER (day <= 30), 0), NULL)::DECIMAL(18, 4) AS revenue_30,
       if(age > 90, coalesce(sum(revenue) FILTER (day <= 90), 0), NULL)::DECIMAL(18, 4) AS revenue_90,
       if(age > 180, coalesce(sum(revenue) FILTER (day <= 180), 0), NULL)::DECIMAL(18, 4) AS revenue_180,
       if(age > 270, coalesce(sum(revenue) FILTER (day <= 270), 0), NULL)::DECIMAL(18, 4) AS revenue_270,
       count(DISTINCT date) FILTER (revenue > 0) AS earning_days,
       max(day) FILTER (revenue > 0) AS last_earning_day
FROM (SELECT *, DATE '2022-10-15' - install_date AS age FROM paid_installs WHERE install_date IS NOT NULL) i
LEFT JOIN paid_revenue r ON i.install_pk = r.install_pk AND r.day >= 0 AND r.date <= DATE '2022-10-14'
GROUP BY i.install_pk, i.install_date, i.app_name, i.platform, i.source, age
