SELECT record_id, machine_id,
       $parse_iso_time(p."date")::DATE AS "date",
       coalesce($parse_count(p.units_produced), 0) AS units_produced,
       coalesce($parse_count(p.defect_count), 0) AS defect_count,
       $parse_count(p.units_produced) IS NOT NULL AS units_reported,
       received_at
FROM production_output p
