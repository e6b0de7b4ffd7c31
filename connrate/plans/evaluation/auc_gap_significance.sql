WITH cases AS (
    SELECT DISTINCT a.model_name AS model_a, b.model_name AS model_b, case_id,
           made_connection AS label, a.p1 AS p1_a, b.p1 AS p1_b
    FROM scores a JOIN scores b USING (case_id, made_connection)
    WHERE a.model_name < b.model_name
), placed AS (
    SELECT c.model_a, c.model_b, c.case_id, c.label,
           avg((1 + sign(c.p1_a - o.p1_a) * (c.label - o.label)) / 2) AS place_a,
           avg((1 + sign(c.p1_b - o.p1_b) * (c.label - o.label)) / 2) AS place_b
    FROM cases c LEFT JOIN cases o
        ON c.model_a = o.model_a AND c.model_b = o.model_b AND c.label = 1 - o.label
    GROUP BY ALL
)
SELECT model_a, model_b, sum(label)::BIGINT AS made, sum(1 - label)::BIGINT AS missed,
       avg(place_a) FILTER (label = 1) AS auc_a, avg(place_b) FILTER (label = 1) AS auc_b,
       sqrt(var_samp(place_a - place_b) FILTER (label = 1) / made
                + var_samp(place_a - place_b) FILTER (label = 0) / missed) AS std_error,
       abs(auc_a - auc_b) > 1.96 * std_error AS significant
FROM placed GROUP BY model_a, model_b
