-- uses: running_spells
WITH lengths AS (
    SELECT machine_type, ceil(length)::INTEGER AS spell_days,
           (sum(count(*)) OVER (PARTITION BY machine_type ORDER BY spell_days DESC))::BIGINT AS at_risk,
           count(*) FILTER (ended) AS events, count(*) FILTER (NOT ended) AS censored
    FROM running_spells
    GROUP BY machine_type, spell_days
)
SELECT *, product((at_risk - events) / at_risk) OVER (PARTITION BY machine_type ORDER BY spell_days) AS survival
FROM lengths
