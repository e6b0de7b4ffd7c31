WITH flagged AS (
    SELECT *, made_connection = positive_label AS is_positive,
           avg((made_connection = positive_label)::INT) OVER (
               PARTITION BY model_name, positive_label ORDER BY if(positive_label = 1, -p1, p1)
           ) AS precision_here
    FROM (SELECT *, unnest([0, 1]) AS positive_label FROM scores)
), counts AS (
    SELECT model_name, positive_label, count(*) FILTER (is_positive) AS support,
           count(*) FILTER (prediction = positive_label) AS predicted,
           count(*) FILTER (is_positive AND prediction = positive_label) AS hits,
           avg(precision_here) FILTER (is_positive) AS average_precision
    FROM flagged GROUP BY ALL
)
SELECT model_name, positive_label, support,
       coalesce(hits / nullif(predicted, 0), 0) AS class_precision,
       coalesce(hits / nullif(support, 0), 0) AS class_recall,
       if(hits = 0, 0, 2 / (1 / class_precision + 1 / class_recall)) AS class_f1,
       average_precision
FROM counts
