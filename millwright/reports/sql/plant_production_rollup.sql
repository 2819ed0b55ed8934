-- uses: gold_production_analytics
SELECT CASE grouping(plant_location, machine_type, month_start)
            WHEN 0 THEN 'month' WHEN 1 THEN 'type' WHEN 3 THEN 'plant' ELSE 'all' END AS level,
       plant_location, machine_type, month_start, count(*) AS machine_days,
       sum(units_produced)::BIGINT AS units_produced, sum(defect_count)::BIGINT AS defect_count,
       coalesce(100 * sum(defect_count) / nullif(sum(units_produced), 0), 0) AS defect_rate
FROM (SELECT *, date_trunc('month', "date")::DATE AS month_start FROM gold_production_analytics)
GROUP BY ROLLUP (plant_location, machine_type, month_start)
HAVING count(*) > 0
