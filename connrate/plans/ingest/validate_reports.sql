SELECT report_month, count(*) AS total_rows,
       count(*) FILTER (heading = 1) AS repeated,
       count(*) FILTER (heading = 2) AS bad_date,
       count(*) FILTER (heading = 3) AS bad_time,
       count(*) FILTER (heading = 4) AS missing_code,
       count(*) FILTER (heading = 5) AS not_completed,
       count(*) FILTER (heading = 6) AS missing_delay,
       count(*) FILTER (heading IS NULL) AS usable
FROM (
    SELECT report_month,
           CASE WHEN row_number() OVER (PARTITION BY report_id) > 1 THEN 1
                WHEN flight_date IS NULL THEN 2
                WHEN dep_clock IS NULL OR arr_clock IS NULL THEN 3
                WHEN op_unique_carrier IS NULL OR origin IS NULL OR dest IS NULL THEN 4
                WHEN NOT is_flown THEN 5
                WHEN dep_delay IS NULL OR arr_delay IS NULL THEN 6 END AS heading
    FROM reports
)
GROUP BY ALL
