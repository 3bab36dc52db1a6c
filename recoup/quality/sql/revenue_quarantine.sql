SELECT r.install_pk, r.date, r.revenue, make_timestamp(epoch_us(r.loaded_at)) AS loaded_at,
       CASE WHEN r.install_pk IS NULL THEN 'no_key'
            WHEN i.install_pk IS NULL THEN 'unknown_install'
            WHEN r.date IS NULL OR i.install_date IS NULL THEN 'no_date'
            WHEN r.revenue IS NULL THEN 'no_amount'
            WHEN r.date < i.install_date THEN 'before_install'
            WHEN r.date > make_timestamp(epoch_us(r.loaded_at))::DATE THEN 'future_date' END AS reason
FROM user_revenue r LEFT JOIN installs i ON r.install_pk = i.install_pk
WHERE reason IS NOT NULL
