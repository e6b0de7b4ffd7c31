WITH latest AS (
    SELECT experiment_id, run_id, metric,
           first(metric_value ORDER BY logged_at DESC, metric_value DESC) AS reading
    FROM run_metrics WHERE metric_value IS NOT NULL GROUP BY ALL
), runs AS (
    SELECT experiment_id, run_id,
           max(reading) FILTER (metric = 'AUC_ROC') AS auc_roc,
           max(reading) FILTER (metric = 'AUC_PR') AS auc_pr,
           max(reading) FILTER (metric = 'F1_Score') AS f1_score,
           max(reading) FILTER (metric = 'Precision') AS precision_value,
           max(reading) FILTER (metric = 'Recall') AS recall_value
    FROM latest GROUP BY ALL
)
SELECT experiment_id, run_id, count(*) OVER (PARTITION BY experiment_id) AS competing_runs,
       auc_roc, auc_pr, f1_score, precision_value, recall_value
FROM runs WHERE auc_roc IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY experiment_id ORDER BY auc_roc DESC, run_id) = 1
