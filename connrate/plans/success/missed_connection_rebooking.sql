SELECT report_id_a, report_id_b, c.report_id AS report_id_c,
       date_diff('minute', schedule_dep_b, c.actual_dept)::INT AS extra_wait_mins
FROM (SELECT * FROM pairs WHERE time_left < 30)
LEFT JOIN flown c ON c.origin = hub AND c.dest = dest_b
    AND c.actual_dept BETWEEN actual_arr_a + INTERVAL 30 MINUTE
                          AND actual_arr_a + INTERVAL 1440 MINUTE
QUALIFY row_number() OVER (
    PARTITION BY report_id_a, report_id_b ORDER BY c.actual_dept, c.report_id) = 1
