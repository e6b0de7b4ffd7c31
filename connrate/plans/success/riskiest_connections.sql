SELECT hub,
       row_number() OVER (
           PARTITION BY hub ORDER BY missed DESC, pairs, carrier_a, fl_num_a, carrier_b, fl_num_b
       )::INT AS risk_rank,
       carrier_a, fl_num_a, carrier_b, fl_num_b, pairs, missed
FROM (
    SELECT hub, op_unique_carrier_a AS carrier_a, fl_num_a, op_unique_carrier_b AS carrier_b,
           fl_num_b, count(*) AS pairs, count(*) FILTER (made_connection = 0) AS missed
    FROM pairs GROUP BY ALL
)
WHERE missed > 0 AND carrier_a IS NOT NULL AND fl_num_a IS NOT NULL
  AND carrier_b IS NOT NULL AND fl_num_b IS NOT NULL
QUALIFY risk_rank <= 10
