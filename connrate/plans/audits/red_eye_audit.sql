SELECT origin, dest, count(*) AS flights,
       count(*) FILTER (crs_arr_time < crs_dep_time) AS rolled,
       count(*) FILTER (
           abs(date_diff('minute', schedule_dep, schedule_arr) - crs_elapsed_time) > 720
       ) AS wrong_day
FROM reports
WHERE origin IS NOT NULL AND dest IS NOT NULL
  AND schedule_dep IS NOT NULL AND schedule_arr IS NOT NULL
GROUP BY ALL HAVING rolled > 0 OR wrong_day > 0
