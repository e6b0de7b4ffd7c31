SELECT flight_date, op_unique_carrier, op_carrier_fl_num, origin,
       count(DISTINCT report_id) AS reports,
       first(report_id ORDER BY loaded_at DESC, report_id DESC) AS latest_report_id,
       count(DISTINCT (dep_delay, arr_delay, cancelled, diverted)) > 1 AS conflicting
FROM reports
WHERE flight_date IS NOT NULL AND op_unique_carrier IS NOT NULL
  AND op_carrier_fl_num IS NOT NULL AND origin IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT report_id) > 1
