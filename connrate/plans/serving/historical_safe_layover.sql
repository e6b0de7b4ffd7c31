WITH bands AS (
    SELECT hub, op_unique_carrier_a AS carrier, layover // 15 * 15 AS band, count(*) AS size,
           count(*) >= 10 AND 5 * sum(made_connection) > 4 * count(*) AS is_safe
    FROM pairs GROUP BY ALL
)
SELECT scenario_id, coalesce(sum(size), 0)::BIGINT AS history_pairs,
       coalesce(min(band) FILTER (is_safe), 90) AS safe_layover,
       coalesce(bool_or(is_safe), false) AS reached
FROM (SELECT DISTINCT * FROM scenarios) LEFT JOIN bands USING (hub, carrier)
GROUP BY ALL
