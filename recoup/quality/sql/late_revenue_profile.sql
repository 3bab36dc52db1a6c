WITH delays AS (
    SELECT date_trunc('month', date)::DATE AS revenue_month,
           (make_timestamp(epoch_us(loaded_at))::DATE - date)::INT AS delay_days,
           count(*) AS revenue_rows, coalesce(sum(revenue), 0)::DECIMAL(18, 4) AS revenue
    FROM user_revenue WHERE date IS NOT NULL GROUP BY ALL
)
SELECT *, sum(revenue_rows) OVER known / sum(revenue_rows) OVER whole AS rows_known_share,
       (sum(revenue) OVER known)::DOUBLE / nullif(sum(revenue) OVER whole, 0)::DOUBLE AS revenue_known_share
FROM delays
WINDOW whole AS (PARTITION BY revenue_month), known AS (PARTITION BY revenue_month ORDER BY delay_days)
