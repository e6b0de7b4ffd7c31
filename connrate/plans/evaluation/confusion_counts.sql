SELECT model_name, cell // 2 AS made_connection, cell % 2 AS prediction,
       count(*) FILTER (2 * outcome + predicted = cell) AS row_count,
       row_count / nullif(count(*) FILTER (outcome = cell // 2), 0) AS label_share
FROM (
    SELECT model_name, made_connection AS outcome, prediction AS predicted,
           unnest([0, 1, 2, 3]) AS cell
    FROM scores
)
GROUP BY model_name, cell
