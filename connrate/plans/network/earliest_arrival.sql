WITH RECURSIVE flights AS (
    SELECT DISTINCT * FROM flown
    WHERE origin IS NOT NULL AND dest IS NOT NULL
      AND actual_dept IS NOT NULL AND actual_arr IS NOT NULL
), busiest AS (
    SELECT origin FROM flights GROUP BY origin ORDER BY count(*) DESC, origin LIMIT 1
), journeys(report_id, legs) AS (
    SELECT report_id, 1 FROM flights SEMI JOIN busiest USING (origin)
    UNION
    SELECT report_id_b, legs + 1
    FROM journeys JOIN pairs ON report_id_a = report_id
    WHERE made_connection = 1 AND report_id_b IN (SELECT report_id FROM flights)
)
SELECT flight_date, dest AS airport, min(actual_arr) AS earliest_arrival, min(legs) AS fewest_legs
FROM journeys JOIN flights USING (report_id)
WHERE dest NOT IN (SELECT origin FROM busiest)
GROUP BY ALL
