SELECT ['hub_month', 'hub', 'month', 'all'][grouping(hub, travel_month) + 1] AS total_level,
       hub, travel_month, count(*) AS pairs, sum(made_connection)::BIGINT AS made,
       avg(made_connection) AS success_rate
FROM pairs GROUP BY CUBE (hub, travel_month) HAVING count(*) > 0
