SELECT hub, hub_congestion_hour, count(*) AS pairs, sum(made_connection)::BIGINT AS made,
       avg(made_connection) AS success_rate, count(DISTINCT report_id_b) AS departures
FROM pairs GROUP BY ALL
