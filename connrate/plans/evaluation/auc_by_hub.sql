SELECT model_name, dest_a AS hub, count(*) FILTER (made_connection = 1) AS made,
       count(*) FILTER (made_connection = 0) AS missed,
       (sum(mean_rank * made_connection) - made * (made + 1) / 2) / nullif(made * missed, 0)
           AS auc_roc,
       avg((p1 - made_connection) ^ 2) AS brier
FROM (
    SELECT *, rank() OVER (PARTITION BY model_name, dest_a ORDER BY p1)
              + (count(*) OVER (PARTITION BY model_name, dest_a, p1) - 1) / 2 AS mean_rank
    FROM scores WHERE dest_a IS NOT NULL
)
GROUP BY model_name, dest_a
