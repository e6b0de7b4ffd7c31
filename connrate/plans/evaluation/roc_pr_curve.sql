SELECT model_name, p1 AS threshold, true_pos::BIGINT AS true_pos, false_pos::BIGINT AS false_pos,
       true_pos / nullif(all_made, 0) AS tpr, false_pos / nullif(all_missed, 0) AS fpr,
       true_pos / (true_pos + false_pos) AS precision_made
FROM curve
