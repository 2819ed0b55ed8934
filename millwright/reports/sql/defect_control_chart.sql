-- uses: plausible_days
SELECT *, defect_count / units_produced AS defect_share,
       sum(defect_count) OVER machine / sum(units_produced) OVER machine AS usual_share,
       usual_share + 3 * sqrt(usual_share * (1 - usual_share) / units_produced) AS upper_limit
FROM plausible_days
WINDOW machine AS (PARTITION BY machine_id)
QUALIFY defect_share - upper_limit > 1e-9
