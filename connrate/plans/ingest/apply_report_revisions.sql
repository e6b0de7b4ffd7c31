SELECT report_id, revision_id,
       fl_date, op_unique_carrier, origin, dest, crs_dep_time, dep_time, dep_delay,
       crs_arr_time, arr_time, arr_delay, cancelled, diverted, crs_elapsed_time
FROM (
    SELECT DISTINCT * FROM reports ANTI JOIN winners USING (report_id)
    UNION ALL BY NAME
    SELECT * FROM winners WHERE NOT withdrawn
)
