-- uses: paid_revenue
SELECT * EXCLUDE (loaded_at) FROM paid_revenue
