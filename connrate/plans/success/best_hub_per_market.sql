SELECT *, count(*) OVER (PARTITION BY origin, dest) AS hub_choices
FROM (
    SELECT origin_a AS origin, dest_b AS dest, hub, count(*) AS pairs,
           sum(made_connection)::BIGINT AS made, made / count(*) AS success_rate
    FROM pairs WHERE origin_a != dest_b
    GROUP BY origin_a, dest_b, hub HAVING count(*) >= 5
)
QUALIFY row_number() OVER (
    PARTITION BY origin, dest ORDER BY success_rate DESC, pairs DESC, hub) = 1
