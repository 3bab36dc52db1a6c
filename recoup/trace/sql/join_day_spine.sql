-- uses: agg_distinct_cohorts
SELECT *, unnest(range(271))::INT AS day FROM agg_distinct_cohorts
