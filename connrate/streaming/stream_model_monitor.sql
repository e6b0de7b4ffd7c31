SELECT model_name, scored_at::DATE AS score_date, count(*) AS cases,
       count(*) - count(p1 + made_connection) AS incomplete,
       count(*) FILTER (p1 > 0.5 AND made_connection = 1) AS true_pos,
       count(*) FILTER (p1 > 0.5 AND made_connection = 0) AS false_pos,
       count(*) FILTER (p1 <= 0.5 AND made_connection = 0) AS true_neg,
       count(*) FILTER (p1 <= 0.5 AND made_connection = 1) AS false_neg,
       avg(((p1 > 0.5)::INT = made_connection)::INT) AS accuracy,
       avg((p1 - made_connection) ^ 2) AS brier
FROM (SELECT DISTINCT * FROM holdout_scores) GROUP BY ALL
