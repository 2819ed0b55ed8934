-- uses: machine_availability, plausible_days
SELECT machine_id, week_start, availability,
       sum(units_produced) / nullif(7 * best_day * availability, 0) AS performance,
       1 - sum(defect_count) / sum(units_produced) AS quality,
       sum(units_produced - defect_count) / (7 * best_day) AS oee
FROM machine_availability
JOIN (SELECT *, max(units_produced::DOUBLE) OVER (PARTITION BY machine_id) AS best_day FROM plausible_days)
    USING (machine_id)
WHERE "date" BETWEEN week_start AND week_start + 6
GROUP BY machine_id, week_start, availability, best_day
