WITH flights AS (
    SELECT DISTINCT * FROM flown WHERE tail_num IS NOT NULL AND schedule_dep IS NOT NULL
), marked AS (
    SELECT *, if(late_aircraft_delay > 0 AND lag(arr_delay) OVER w >= 15
                     AND lag(dest) OVER w = origin
                     AND date_diff('minute', lag(schedule_dep) OVER w, schedule_dep) <= 1440,
                 0, 1) AS starts
    FROM flights WINDOW w AS (PARTITION BY tail_num ORDER BY schedule_dep, report_id)
), chained AS (
    SELECT *, sum(starts) OVER (PARTITION BY tail_num ORDER BY schedule_dep, report_id) AS chain
    FROM marked WHERE arr_delay >= 15
), broken AS (
    SELECT report_id, count(DISTINCT report_id_b) AS broken
    FROM chained JOIN pairs ON report_id = report_id_a
    WHERE time_left < 30 AND time_left + arr_delay >= 30 GROUP BY ALL
)
SELECT arg_max(report_id, starts) AS root_report_id, arg_max_null(origin, starts) AS root_airport,
       tail_num, count(*)::INT AS legs, sum(arr_delay)::BIGINT AS delay_mins,
       coalesce(sum(broken), 0)::BIGINT AS broken_connections
FROM chained LEFT JOIN broken USING (report_id) GROUP BY tail_num, chain
