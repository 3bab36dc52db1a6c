-- uses: checkpoint_revenue_incremental
SELECT * FROM checkpoint_revenue_incremental
