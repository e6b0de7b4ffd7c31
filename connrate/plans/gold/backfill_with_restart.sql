SELECT date_trunc('month', flight_date)::DATE AS flight_month, count(*) AS pairs,
       sum(made_connection)::BIGINT AS made, sum(is_same_airline)::BIGINT AS same_airline,
       sum(layover)::BIGINT AS layover_mins
FROM pairs GROUP BY ALL
