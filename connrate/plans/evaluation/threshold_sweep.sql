SELECT model_name, threshold_pct,
       count(*) FILTER (is_safe AND made_connection = 1) AS safe_made,
       count(*) FILTER (is_safe AND made_connection = 0) AS safe_missed,
       avg(made_connection) FILTER (is_safe) AS precision_made,
       avg(is_safe::INT) FILTER (made_connection = 1) AS recall_made,
       avg(1 - is_safe::INT) FILTER (made_connection = 0) AS misses_caught
FROM (
    SELECT *, p1 > threshold_pct / 100 AS is_safe
    FROM (SELECT *, unnest(range(5, 100, 5))::INT AS threshold_pct FROM scores)
)
GROUP BY ALL
