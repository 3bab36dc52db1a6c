-- uses: paid_installs
SELECT i.*, r.date, r.revenue, r.loaded_at, (r.date - i.install_date)::INT AS day
FROM paid_installs i JOIN user_revenue r USING (install_pk)
