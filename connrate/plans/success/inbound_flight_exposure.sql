SELECT report_id, count(report_id_b) AS onward_pairs,
       count(*) FILTER (made_connection = 0) AS missed,
       min(layover) FILTER (made_connection = 1) AS shortest_made_layover
FROM (SELECT DISTINCT report_id FROM flown)
LEFT JOIN (SELECT DISTINCT * FROM pairs) ON report_id = report_id_a
GROUP BY ALL
