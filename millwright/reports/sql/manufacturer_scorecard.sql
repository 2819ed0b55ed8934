-- uses: judged_readings, silver_machines, silver_maintenance
SELECT manufacturer, year(install_date)::INTEGER AS install_year, count(*) AS machine_count,
       coalesce(sum(r.n), 0)::BIGINT AS readings, sum(r.flagged) / sum(r.n) AS flagged_share,
       coalesce(sum(l.n), 0)::BIGINT AS maintenance_events,
       coalesce(sum(l.downtime), 0) / count(*) AS downtime_per_machine
FROM silver_machines
LEFT JOIN (SELECT machine_id, count(*) AS n, count(*) FILTER (is_flagged) AS flagged
    FROM judged_readings GROUP BY ALL) r USING (machine_id)
LEFT JOIN (SELECT machine_id, count(*) AS n, sum(downtime_hours) AS downtime FROM silver_maintenance GROUP BY ALL) l
    USING (machine_id)
GROUP BY ALL
