SELECT op_unique_carrier_a AS carrier_a, op_unique_carrier_b AS carrier_b, is_same_airline,
       count(*) AS pairs, sum(made_connection)::BIGINT AS made,
       avg(made_connection) AS success_rate, avg(layover) AS mean_layover,
       count(DISTINCT hub) AS hubs
FROM pairs WHERE carrier_a IS NOT NULL AND carrier_b IS NOT NULL GROUP BY ALL
