WITH calls AS (
    SELECT DISTINCT case_id, model_name, p1, prediction = made_connection AS is_right FROM scores
)
SELECT a.model_name AS model_a, b.model_name AS model_b, count(*) AS shared_cases,
       count(*) FILTER (a.is_right AND b.is_right) AS both_right,
       count(*) FILTER (a.is_right AND NOT b.is_right) AS only_a_right,
       count(*) FILTER (NOT a.is_right AND b.is_right) AS only_b_right,
       count(*) FILTER (NOT a.is_right AND NOT b.is_right) AS both_wrong,
       avg(abs(a.p1 - b.p1)) AS mean_abs_gap
FROM calls a JOIN calls b ON a.case_id = b.case_id AND a.model_name < b.model_name
GROUP BY ALL
