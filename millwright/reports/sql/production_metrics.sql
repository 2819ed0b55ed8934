-- uses: silver_production
SELECT machine_id, count(*) AS total_production_records, sum(units_produced)::BIGINT AS lifetime_units_produced,
       count(*) FILTER (NOT units_reported) AS downtime_days
FROM silver_production
GROUP BY machine_id
