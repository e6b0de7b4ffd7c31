SELECT hub, layover_band, count(*) AS pairs, sum(made_connection)::BIGINT AS made,
       avg(made_connection) AS success_rate,
       sum(sum(made_connection)) OVER longer / sum(count(*)) OVER longer AS rate_from_here
FROM (SELECT *, layover // 15 * 15 AS layover_band FROM pairs)
GROUP BY hub, layover_band
WINDOW longer AS (PARTITION BY hub ORDER BY layover_band DESC)
