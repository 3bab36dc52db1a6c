-- uses: unpivot_measures
SELECT label, count(value) AS cohorts, split_part(label, '_', 2)::INT AS day,
       coalesce(nullif(split_part(label, '_', 3), ''), 'actual') || '_cumulative_revenue' AS measure
FROM unpivot_measures
GROUP BY label
