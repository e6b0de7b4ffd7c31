SELECT model_name, least(floor(10 * p1), 9)::INT AS score_bin, count(*) AS row_count,
       avg(p1) AS mean_p1, avg(25 * p1 / (25 * p1 + 1 - p1)) AS mean_corrected,
       avg(made_connection) AS observed_rate
FROM scores GROUP BY ALL
