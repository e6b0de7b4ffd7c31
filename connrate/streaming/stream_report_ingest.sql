SELECT DISTINCT report_id, flight_date, schedule_dep, schedule_arr,
       CASE WHEN schedule_dep IS NULL OR schedule_arr IS NULL OR origin IS NULL OR dest IS NULL
                 OR cancelled IS NULL OR diverted IS NULL THEN 'invalid'
            WHEN cancelled != 0 THEN 'cancelled'
            WHEN diverted != 0 THEN 'diverted'
            ELSE 'flown' END AS status,
       (loaded_at::DATE - flight_date)::INT AS load_lag_days
FROM reports
