SELECT a.report_id AS report_id_a, b.report_id AS report_id_b, a.dest AS hub,
       a.schedule_arr AS schedule_arr_a,
       date_diff('minute', a.schedule_arr, b.schedule_dep)::DOUBLE AS scheduled_layover_mins,
       if(a.actual_arr + INTERVAL 30 MINUTE <= b.actual_dept, 1, 0) AS made_connection,
       a.flight_date = b.flight_date AS same_date
FROM flown a JOIN flown b ON a.dest = b.origin
WHERE b.schedule_dep BETWEEN a.schedule_arr + INTERVAL 30 MINUTE
                         AND a.schedule_arr + INTERVAL 360 MINUTE
