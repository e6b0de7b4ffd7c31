WITH latest AS (
    SELECT DISTINCT * FROM flown ANTI JOIN winners USING (report_id)
    UNION ALL BY NAME
    SELECT * FROM winners WHERE NOT withdrawn AND is_flown
), touched AS (
    SELECT flight_date FROM reports SEMI JOIN winners USING (report_id)
    UNION SELECT flight_date FROM winners WHERE NOT withdrawn
)
SELECT a.flight_date, a.dest AS hub, count(*) AS pairs,
       count(*) FILTER (a.actual_arr + INTERVAL 30 MINUTE <= b.actual_dept) AS made,
       touched.flight_date IS NOT NULL AS refreshed
FROM latest a
JOIN latest b ON a.dest = b.origin AND a.flight_date = b.flight_date
LEFT JOIN touched ON touched.flight_date = a.flight_date
WHERE date_diff('minute', a.schedule_arr, b.schedule_dep) BETWEEN 30 AND 360
GROUP BY ALL
