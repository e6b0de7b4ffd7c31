WITH points AS (
    SELECT *, true_pos / (true_pos + false_pos) AS height,
           lag(true_pos / (true_pos + false_pos)) OVER (PARTITION BY model_name ORDER BY p1 DESC)
               AS height_before
    FROM curve
), areas AS (
    SELECT model_name,
           sum(made * (all_missed - false_pos + missed / 2) / (all_made * all_missed)) AS roc,
           sum(made / all_made * (height + coalesce(height_before, height)) / 2) AS pr
    FROM points WHERE all_made > 0 AND all_missed > 0 GROUP BY ALL
), classes AS (
    SELECT model_name, count(*) FILTER (made_connection = class) AS support,
           count(*) FILTER (made_connection = class AND prediction = class) AS hits,
           coalesce(hits / nullif(count(*) FILTER (prediction = class), 0), 0) AS p,
           coalesce(hits / nullif(support, 0), 0) AS r
    FROM (SELECT *, unnest([0, 1]) AS class FROM scores) GROUP BY model_name, class
), weighted AS (
    SELECT model_name, sum(support * p) / sum(support) AS mean_p,
           sum(support * r) / sum(support) AS mean_r,
           sum(support * coalesce(2 * p * r / nullif(p + r, 0), 0)) / sum(support) AS mean_f1
    FROM classes GROUP BY ALL
)
SELECT model_name, unnest(['AUC_ROC', 'AUC_PR', 'F1_Score', 'Precision', 'Recall']) AS metric,
       unnest([roc, pr, mean_f1, mean_p, mean_r]) AS metric_value
FROM weighted LEFT JOIN areas USING (model_name)
